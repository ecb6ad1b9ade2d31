-- uses: stream_price_upsert
WITH market_data AS (FROM stream_price_upsert)
SELECT DISTINCT ON (ticker) ticker, trade_date, close_price, ret_1d, ret_20d, avg_value_20d, vol_20d
FROM ({{price_frames}})
ORDER BY trade_date DESC
