-- uses: broker_net, daily_broker_agg
WITH monthly AS (
    SELECT date_trunc('month', trade_date)::DATE AS month_start, broker_code, is_foreign,
        count(DISTINCT ticker) AS n_tickers,
        ifnull(sum(gross_value), 0)::DECIMAL(38, 0) AS gross_value,
        ifnull(sum(net_value), 0)::DECIMAL(38, 0) AS net_value
    FROM broker_net
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND broker_code IS NOT NULL
    GROUP BY ALL
)
SELECT *, gross_value / nullif(sum(gross_value) OVER (PARTITION BY month_start), 0) AS market_share,
    (
        SELECT count(*) FROM daily_broker_agg
        WHERE top_buyer_code = broker_code AND date_trunc('month', trade_date) = month_start
    ) AS n_top_buyer_days
FROM monthly
