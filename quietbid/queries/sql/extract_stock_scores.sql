SELECT * FROM stock_scores WHERE trade_date >= DATE '2024-02-01'
