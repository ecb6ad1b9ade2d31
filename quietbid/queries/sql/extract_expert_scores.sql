SELECT * FROM expert_scores WHERE trade_date >= DATE '2024-02-01'
