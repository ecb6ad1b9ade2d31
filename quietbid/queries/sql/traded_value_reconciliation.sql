-- uses: daily_broker_agg
SELECT ticker, count(*) AS n_broker_days, count(*) - count(priced) AS n_unpriced_days,
    count(miss) AS n_compared_days, avg(miss) AS avg_error, max(miss) AS max_error
FROM (
    SELECT ticker, priced, CASE WHEN total_value > 0 THEN abs(value_idr - total_value) / total_value END AS miss
    FROM daily_broker_agg LEFT JOIN (SELECT DISTINCT *, true AS priced FROM market_data) USING (ticker, trade_date)
)
GROUP BY ticker
