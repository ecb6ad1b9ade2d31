-- uses: unmapped_brokers, buy_sell_imbalance
SELECT *, n_unmapped_brokers = 0 AND 100 * n_imbalanced_days <= n_ticker_days AS passed
FROM (
    SELECT count(*) AS n_rows, count(DISTINCT s.ticker) AS n_tickers,
        min(s.trade_date) AS from_dt, max(s.trade_date) AS to_dt,
        count(*) FILTER (ticker IS NULL OR trade_date IS NULL OR broker_code IS NULL) AS n_null_key_rows,
        count(DISTINCT (ticker, trade_date)) FILTER (ticker IS NOT NULL AND trade_date IS NOT NULL) AS n_ticker_days,
        (SELECT count(*) FROM unmapped_brokers) AS n_unmapped_brokers,
        (SELECT count(*) FROM buy_sell_imbalance) AS n_imbalanced_days
    FROM broker_summary s
)
