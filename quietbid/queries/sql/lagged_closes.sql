-- uses: price_rows
SELECT ticker, trade_date, close_price, close_lag1, close_lag5, close_lag20 FROM price_rows
