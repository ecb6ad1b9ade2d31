-- The holding is walked day by day.
WITH RECURSIVE days AS (
    SELECT ticker, broker_code, trade_date, sum(buy_lot - sell_lot)::BIGINT AS change,
        sum(buy_value) / (100 * sum(buy_lot)) AS price,
        row_number() OVER (PARTITION BY ticker, broker_code ORDER BY trade_date) AS step
    FROM broker_summary
    WHERE COLUMNS(*) IS NOT NULL AND least(buy_lot, buy_value, sell_lot, sell_value) >= 0
    GROUP BY ticker, broker_code, trade_date
),
walk (ticker, broker_code, step, held_lots, avg_cost, held_since) AS (
    SELECT DISTINCT ticker, broker_code, 0::BIGINT, 0::BIGINT, 0::DOUBLE, NULL::DATE FROM days
    UNION ALL
    SELECT d.ticker, d.broker_code, d.step, greatest(held_lots + change, 0),
        if(change > 0, (held_lots * avg_cost + change * price) / (held_lots + change), avg_cost),
        if(change > 0 AND held_lots = 0, trade_date, held_since)
    FROM walk w JOIN days d ON d.ticker = w.ticker AND d.broker_code = w.broker_code AND d.step = w.step + 1
)
SELECT * EXCLUDE (step)
FROM (SELECT DISTINCT ON (ticker, broker_code) * FROM walk ORDER BY step DESC)
WHERE held_lots > 0
