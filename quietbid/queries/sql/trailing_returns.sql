-- uses: price_rows
SELECT ticker, trade_date, ret_20d, ret_5d FROM price_rows
