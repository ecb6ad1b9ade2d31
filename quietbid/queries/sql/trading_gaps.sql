WITH steps AS (
    SELECT ticker, trade_date AS last_seen, lead(trade_date) OVER history AS resumed_on
    FROM (SELECT DISTINCT ticker, trade_date FROM market_data)
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, last_seen, resumed_on, count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT trade_date FROM market_data) ON trade_date > last_seen AND trade_date < resumed_on
GROUP BY ALL
