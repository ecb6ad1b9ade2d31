SELECT * EXCLUDE (volume_shares, value_idr)
FROM market_data
WHERE high_price < low_price OR close_price > high_price OR close_price < low_price
