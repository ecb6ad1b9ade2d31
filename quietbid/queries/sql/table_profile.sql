WITH loaded (tbl, code, day) AS (
    SELECT 'market_data', ticker, trade_date FROM market_data
    UNION ALL SELECT 'expert_scores', ticker, trade_date FROM expert_scores
    UNION ALL SELECT 'stock_scores', ticker, trade_date FROM stock_scores
)
SELECT tbl, count(code) AS n_rows, count(DISTINCT code) AS n_tickers, min(day) AS from_dt, max(day) AS to_dt
FROM (VALUES ('market_data'), ('expert_scores'), ('stock_scores')) facts (tbl) LEFT JOIN loaded USING (tbl)
GROUP BY tbl
