-- uses: price_rows
SELECT ticker, trade_date, fwd_ret_5d, fwd_ret_20d FROM price_rows
