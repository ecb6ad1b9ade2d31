WITH keyed (tbl, code, trade_date, broker_code, whole_row) AS (
    SELECT 'market_data', ticker, trade_date, NULL, t::VARCHAR FROM market_data t
    UNION ALL SELECT 'expert_scores', ticker, trade_date, NULL, t::VARCHAR FROM expert_scores t
    UNION ALL SELECT 'stock_scores', ticker, trade_date, NULL, t::VARCHAR FROM stock_scores t
    UNION ALL SELECT 'index_daily', index_code, trade_date, NULL, t::VARCHAR FROM index_daily t
    UNION ALL SELECT 'broker_summary', ticker, trade_date, broker_code, t::VARCHAR FROM broker_summary t
)
SELECT tbl, code, trade_date, broker_code, count(*) AS n_rows, count(DISTINCT whole_row) AS n_versions
FROM keyed
GROUP BY ALL
HAVING n_rows > 1
