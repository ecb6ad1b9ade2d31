-- uses: position_sizing
SELECT sector, count(*) AS n_positions, sum(suggested_weight) AS total_weight
FROM position_sizing LEFT JOIN issuers USING (ticker)
WHERE suggested_weight > 0 AND sizing_caveat = 'OK'
GROUP BY sector
