-- uses: watchlist
SELECT ticker, company_name, sector, signal_label, bandar_score, persist_days_20d, ret_20d_pct
FROM watchlist
WHERE signal_label IN ('STEALTH_ACCUMULATION', 'ACCUMULATION')
ORDER BY signal_label = 'STEALTH_ACCUMULATION' DESC, bandar_score DESC, ticker
LIMIT 20
