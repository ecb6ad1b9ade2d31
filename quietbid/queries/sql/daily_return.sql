-- uses: price_rows
SELECT ticker, trade_date, close_price, ret_1d FROM price_rows
