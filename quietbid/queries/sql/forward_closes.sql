-- uses: price_rows
SELECT ticker, trade_date, close_price, close_fwd5, close_fwd20 FROM price_rows
