-- uses: watchlist
SELECT ticker, company_name, sector, bandar_score, persist_days_20d, ret_20d_pct
FROM watchlist
WHERE signal_label = 'STEALTH_ACCUMULATION' AND avg_value_20d >= 5_000_000_000
ORDER BY bandar_score DESC, ticker
LIMIT 20
