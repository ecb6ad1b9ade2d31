-- uses: load_market_data, load_expert_scores, load_stock_scores, load_issuers
WITH loaded (tbl, ticker, trade_date, whole_row) AS (
    SELECT 'market_data', ticker, trade_date, t::VARCHAR FROM load_market_data t
    UNION ALL SELECT 'expert_scores', ticker, trade_date, t::VARCHAR FROM load_expert_scores t
    UNION ALL SELECT 'stock_scores', ticker, trade_date, t::VARCHAR FROM load_stock_scores t
    UNION ALL SELECT 'issuers', ticker, NULL, t::VARCHAR FROM load_issuers t
)
SELECT tbl, ticker, trade_date, count(*) AS n_rows FROM loaded GROUP BY ALL HAVING count(DISTINCT whole_row) > 1
