-- uses: watchlist
SELECT sector, signal_label, avg(COLUMNS(['bandar_score', 'persist_days_20d', 'ret_20d_pct', 'avg_value_20d']))
FROM watchlist
GROUP BY ALL
