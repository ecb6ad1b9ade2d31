SELECT broker_summary.*, broker_name, is_foreign, broker_tier
FROM broker_summary LEFT JOIN brokers USING (broker_code)
