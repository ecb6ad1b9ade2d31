SELECT broker_code, count(*) AS n_rows
FROM broker_summary ANTI JOIN brokers USING (broker_code)
WHERE broker_code IS NOT NULL
GROUP BY ALL
