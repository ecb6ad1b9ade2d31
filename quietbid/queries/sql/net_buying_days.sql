-- uses: broker_net
SELECT ticker, trade_date, broker_code, sum(net_value) AS bought
FROM broker_net
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND broker_code IS NOT NULL
GROUP BY ALL
HAVING bought > 0
