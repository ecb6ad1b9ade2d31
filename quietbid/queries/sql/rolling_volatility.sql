-- uses: price_frames
SELECT ticker, trade_date, ret_1d, vol_20d FROM price_frames
