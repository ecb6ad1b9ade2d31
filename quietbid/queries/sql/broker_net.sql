SELECT ticker, trade_date, broker_code,
    EXISTS (FROM brokers listed WHERE listed.broker_code = s.broker_code AND listed.is_foreign) AS is_foreign,
    buy_value - sell_value AS net_value,
    buy_value + sell_value AS gross_value
FROM broker_summary s
