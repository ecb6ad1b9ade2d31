-- uses: sig_accumulation
-- The universe of each liquidity floor with its four daily ranks.
SELECT *,
    percent_rank() OVER (one_day ORDER BY accum_score_20d NULLS LAST) AS r_accum,
    percent_rank() OVER (one_day ORDER BY dist_score_20d DESC NULLS LAST) AS r_anti_dist,
    percent_rank() OVER (one_day ORDER BY persist_days_20d NULLS LAST) AS r_persist,
    percent_rank() OVER (one_day ORDER BY ret_20d DESC NULLS LAST) AS r_quiet
FROM (SELECT *, unnest([0, 1_000_000_000, 5_000_000_000]) AS min_value FROM sig_accumulation)
WHERE accum_score_20d IS NOT NULL AND avg_value_20d >= min_value
WINDOW one_day AS (PARTITION BY min_value, trade_date)
