-- uses: load_market_data, load_expert_scores, load_stock_scores, load_issuers
WITH market_data AS (
    FROM (SELECT DISTINCT * FROM load_market_data) QUALIFY count(*) OVER (PARTITION BY ticker, trade_date) = 1
),
expert_scores AS (
    FROM (SELECT DISTINCT * FROM load_expert_scores) QUALIFY count(*) OVER (PARTITION BY ticker, trade_date) = 1
),
stock_scores AS (
    FROM (SELECT DISTINCT * FROM load_stock_scores) QUALIFY count(*) OVER (PARTITION BY ticker, trade_date) = 1
),
issuers AS (
    FROM (SELECT DISTINCT * FROM load_issuers) QUALIFY count(*) OVER (PARTITION BY ticker) = 1
)
FROM ({{rebuild_signal_mart}})
