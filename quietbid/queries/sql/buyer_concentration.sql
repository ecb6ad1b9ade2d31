-- uses: daily_broker_agg
SELECT ticker, trade_date, buy_hhi FROM daily_broker_agg
