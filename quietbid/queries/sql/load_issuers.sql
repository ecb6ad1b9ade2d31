-- uses: staged_records
SELECT f[1] AS ticker, f[2] AS company_name, f[3] AS sector, f[4] AS sub_sector,
    f[5]::DECIMAL(38, 0) AS listed_shares, f[6]::DECIMAL(9, 4) AS free_float_pct,
    f[7]::BOOLEAN AS is_lq45, f[8]::BOOLEAN AS is_active
FROM staged_records
WHERE tbl = 'issuers' AND accepted
