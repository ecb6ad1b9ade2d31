-- uses: broker_flow_signals
SELECT ticker, trade_date, CASE WHEN total_value_20d <> 0 THEN foreign_net_20d / total_value_20d END AS accum_intensity
FROM broker_flow_signals
