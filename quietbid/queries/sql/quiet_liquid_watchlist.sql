-- uses: watchlist
SELECT ticker, company_name, sector, bandar_score, persist_days_20d, ret_20d_pct, avg_value_20d, signal_label
FROM watchlist
WHERE signal_label = 'ACCUMULATION' AND avg_value_20d >= 5_000_000_000
ORDER BY bandar_score DESC, ticker
