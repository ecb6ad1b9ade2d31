-- uses: latest_per_ticker, scores_after_feed
SELECT ticker, was.trade_date AS old_date, was.signal_label AS old_label,
    now.trade_date AS new_date, now.signal_label AS new_label, now.bandar_score AS new_score
FROM latest_per_ticker was
FULL JOIN (SELECT DISTINCT ON (ticker) * FROM scores_after_feed ORDER BY trade_date DESC) now USING (ticker)
WHERE old_label IS DISTINCT FROM new_label
