-- uses: extract_active_issuers
SELECT a.ticker, a.company_name, a.sector, a.sub_sector, i.listed_shares, i.free_float_pct,
    if(i.ticker IS NULL, false, i.is_lq45) AS is_lq45,
    a.is_active,
    if(i.ticker IS NULL, 'INSERTED', 'MATCHED') AS merge_action
FROM extract_active_issuers a LEFT JOIN issuers i ON a.ticker = i.ticker
UNION ALL
SELECT *, 'KEPT' FROM issuers ANTI JOIN extract_active_issuers USING (ticker)
