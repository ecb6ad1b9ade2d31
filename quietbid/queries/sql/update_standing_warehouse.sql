-- uses: load_market_data, load_expert_scores, load_stock_scores, load_issuers, watchlist
WITH new_bars AS (
    FROM (SELECT DISTINCT * FROM load_market_data) QUALIFY count(*) OVER (PARTITION BY ticker, trade_date) = 1
),
new_factors AS (
    FROM (SELECT DISTINCT * FROM load_expert_scores) QUALIFY count(*) OVER (PARTITION BY ticker, trade_date) = 1
),
new_verdicts AS (
    FROM (SELECT DISTINCT * FROM load_stock_scores) QUALIFY count(*) OVER (PARTITION BY ticker, trade_date) = 1
),
new_issuers AS (
    FROM (SELECT DISTINCT * FROM load_issuers) QUALIFY count(*) OVER (PARTITION BY ticker) = 1
),
loaded_bars AS (FROM market_data ANTI JOIN new_bars USING (ticker, trade_date) UNION ALL FROM new_bars),
loaded_factors AS (FROM expert_scores ANTI JOIN new_factors USING (ticker, trade_date) UNION ALL FROM new_factors),
loaded_verdicts AS (FROM stock_scores ANTI JOIN new_verdicts USING (ticker, trade_date) UNION ALL FROM new_verdicts),
loaded_issuers AS (FROM issuers ANTI JOIN new_issuers USING (ticker) UNION ALL FROM new_issuers),
merged_bars AS (WITH market_data AS (FROM loaded_bars) SELECT * EXCLUDE (merge_action) FROM ({{upsert_market_data}})),
merged_issuers AS (
    WITH issuers AS (FROM loaded_issuers) SELECT * EXCLUDE (merge_action) FROM ({{merge_issuer_dimension}})
),
served AS (
    WITH market_data AS (FROM merged_bars), expert_scores AS (FROM loaded_factors),
        stock_scores AS (FROM loaded_verdicts), issuers AS (FROM merged_issuers)
    FROM ({{rebuild_signal_mart}})
)
SELECT served.*, watchlist.signal_label AS old_label FROM served LEFT JOIN watchlist USING (ticker)
