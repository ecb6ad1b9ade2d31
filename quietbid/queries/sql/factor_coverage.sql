WITH priced AS (SELECT DISTINCT ticker, trade_date FROM market_data)
SELECT (SELECT count(*) FROM priced) AS price_ticker_days,
    (SELECT count(*) FROM priced SEMI JOIN expert_scores USING (ticker, trade_date)) AS expert_score_ticker_days
