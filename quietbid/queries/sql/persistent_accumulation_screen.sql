-- uses: watchlist
SELECT ticker, company_name, bandar_score, persist_days_20d, ret_20d_pct
FROM watchlist
WHERE signal_label IN ('STEALTH_ACCUMULATION', 'ACCUMULATION')
ORDER BY persist_days_20d DESC, bandar_score DESC, ticker
LIMIT 20
