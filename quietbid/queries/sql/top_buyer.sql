-- uses: daily_broker_agg
SELECT ticker, trade_date, top_buyer_code, top_buyer_share FROM daily_broker_agg
