-- uses: score_history
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date)
        - row_number() OVER (PARTITION BY ticker, signal_label ORDER BY trade_date) AS island
    FROM score_history
)
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, signal_label,
    count(*) AS n_days, max(bandar_score) AS peak_score,
    last(close_price ORDER BY trade_date) / nullif(first(close_price ORDER BY trade_date), 0) - 1 AS episode_ret,
    lead(signal_label) OVER (PARTITION BY ticker ORDER BY start_date) AS next_label
FROM islands
GROUP BY ticker, signal_label, island
