-- uses: staged_records
SELECT tbl, ticker, count(*) AS n_rows, min(day) AS from_dt, max(day) AS to_dt
FROM (SELECT tbl, f[1] AS ticker, if(tbl = 'issuers', NULL, f[2])::DATE AS day FROM staged_records WHERE accepted)
GROUP BY ALL
