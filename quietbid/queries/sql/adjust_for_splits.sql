-- uses: suspected_splits
WITH applied AS (
    SELECT DISTINCT ticker, ex_date, split_ratio
    FROM corporate_actions JOIN suspected_splits USING (ticker)
    WHERE confirmed AND split_ratio > 0 AND ex_date > prev_date AND ex_date <= trade_date
),
bars AS (
    SELECT bar.*, ifnull(product(split_ratio::DOUBLE), 1) AS split_factor
    FROM (SELECT DISTINCT * FROM market_data) bar
    LEFT JOIN applied ON applied.ticker = bar.ticker AND ex_date > trade_date
    GROUP BY ALL
)
SELECT ticker, trade_date, split_factor,
    open_price / split_factor AS adj_open, high_price / split_factor AS adj_high,
    low_price / split_factor AS adj_low, close_price / split_factor AS adj_close,
    volume_shares * split_factor AS adj_volume, value_idr
FROM bars
