-- uses: daily_broker_agg
SELECT ticker, trade_date, top_buyer_code,
    (
        SELECT count(*) FROM daily_broker_agg led
        WHERE led.ticker = today.ticker AND led.top_buyer_code = today.top_buyer_code
            AND today.trade_date - led.trade_date BETWEEN 0 AND 27
    ) AS top_buyer_persistence
FROM daily_broker_agg today
