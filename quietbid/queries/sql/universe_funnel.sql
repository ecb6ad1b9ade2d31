-- uses: sig_accumulation
SELECT trade_date, count(*) AS n_priced,
    count(*) FILTER (fate = 'illiquid') AS n_illiquid,
    count(*) FILTER (fate = 'uncovered') AS n_uncovered,
    count(*) FILTER (fate = 'scored') AS n_scored,
    count(*) FILTER (fate = 'scored' AND ret_20d + dist_score_20d IS NULL) AS n_ranked_on_null
FROM (
    SELECT *, CASE WHEN ifnull(avg_value_20d, 0) < 1e9 THEN 'illiquid'
                   WHEN accum_score_20d IS NULL THEN 'uncovered' ELSE 'scored' END AS fate
    FROM sig_accumulation
)
GROUP BY trade_date
