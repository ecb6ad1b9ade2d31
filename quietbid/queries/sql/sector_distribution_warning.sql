-- uses: watchlist
WITH distributed AS (FROM watchlist WHERE signal_label = 'DISTRIBUTION')
SELECT w.ticker, w.company_name, w.sector, count(*)::INT AS sector_rank, w.bandar_score, w.ret_20d_pct
FROM distributed w
JOIN distributed ahead
    ON ahead.sector IS NOT DISTINCT FROM w.sector AND (ahead.bandar_score, ahead.ticker) <= (w.bandar_score, w.ticker)
GROUP BY ALL
HAVING sector_rank <= 20
