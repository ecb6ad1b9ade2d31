-- uses: price_frames
SELECT ticker, trade_date, value_idr, avg_value_20d FROM price_frames
