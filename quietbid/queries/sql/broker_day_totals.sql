-- uses: daily_broker_agg
SELECT ticker, trade_date, total_value, total_net_buy, foreign_net_value FROM daily_broker_agg
