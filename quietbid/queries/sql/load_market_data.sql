-- uses: staged_records
SELECT f[1] AS ticker, f[2]::DATE AS trade_date,
    f[3]::DECIMAL(18, 4) AS open_price, f[4]::DECIMAL(18, 4) AS high_price,
    f[5]::DECIMAL(18, 4) AS low_price, f[6]::DECIMAL(18, 4) AS close_price,
    f[7]::DECIMAL(38, 0) AS volume_shares, f[8]::DECIMAL(38, 0) AS value_idr
FROM staged_records
WHERE tbl = 'market_data' AND accepted
