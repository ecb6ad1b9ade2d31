-- uses: daily_broker_agg
FROM daily_broker_agg
