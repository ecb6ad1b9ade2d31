-- uses: latest_per_ticker
SELECT l.ticker, l.trade_date, l.signal_label,
    ((SELECT max(trade_date) FROM market_data) - l.trade_date)::INT AS days_stale,
    (SELECT max(trade_date) FROM market_data m WHERE m.ticker = l.ticker) AS last_price_date,
    (SELECT is_active FROM issuers i WHERE i.ticker = l.ticker) AS is_active
FROM latest_per_ticker l
WHERE l.trade_date < (SELECT max(trade_date) FROM market_data)
