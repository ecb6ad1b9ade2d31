-- uses: price_frames
SELECT ticker, trade_date, close_price, volume_shares, value_idr,
    close_lag1, close_lag5, close_lag20, avg_value_20d, vol_20d, close_fwd5, close_fwd20
FROM price_frames
