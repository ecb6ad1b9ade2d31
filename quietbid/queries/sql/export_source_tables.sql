-- uses: extract_market_data, extract_expert_scores, extract_stock_scores, merge_issuer_dimension
WITH written (tbl, ticker, trade_date, control) AS (
    SELECT 'market_data', ticker, trade_date, value_idr::DECIMAL(38, 2) FROM extract_market_data
    UNION ALL SELECT 'expert_scores', ticker, trade_date, accumulation_score FROM extract_expert_scores
    UNION ALL SELECT 'stock_scores', ticker, trade_date, final_score FROM extract_stock_scores
    UNION ALL SELECT 'issuers', ticker, NULL, listed_shares::DECIMAL(38, 2) FROM merge_issuer_dimension
)
SELECT tbl, count(ticker) AS n_rows, count(DISTINCT ticker) AS n_tickers,
    min(written.trade_date) AS from_dt, max(written.trade_date) AS to_dt,
    ifnull(sum(control), 0)::DECIMAL(38, 2) AS control_total
FROM (VALUES ('market_data'), ('expert_scores'), ('stock_scores'), ('issuers')) datasets (tbl)
LEFT JOIN written USING (tbl)
GROUP BY tbl
