-- uses: daily_broker_agg, top_buyer_persistence, daily_price_feat
SELECT ticker, trade_date, total_value, foreign_net_value, buy_hhi, led.top_buyer_code, led.top_buyer_persistence,
    close_price, close_lag20, avg_value_20d, vol_20d, close_fwd20,
    (sum(foreign_net_value) OVER frame)::BIGINT AS foreign_net_20d,
    avg(buy_hhi) OVER frame AS hhi_20d,
    sum(total_value) OVER frame AS total_value_20d
FROM daily_broker_agg NATURAL JOIN daily_price_feat JOIN top_buyer_persistence led USING (ticker, trade_date)
WINDOW frame AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
