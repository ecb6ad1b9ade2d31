-- uses: score_history, scores_after_feed
SELECT ticker, trade_date,
    CASE WHEN was.signal_label IS NULL THEN 'ADDED'
         WHEN now.signal_label IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
    was.bandar_score AS old_score, was.signal_label AS old_label,
    now.bandar_score AS new_score, now.signal_label AS new_label
FROM score_history was FULL JOIN scores_after_feed now USING (ticker, trade_date)
WHERE (old_score, old_label) IS DISTINCT FROM (new_score, new_label)
