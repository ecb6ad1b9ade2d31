-- uses: ranked_scores
SELECT trade_date, factor, count(*) AS n_obs,
    CASE WHEN count(DISTINCT standing) > 1 AND count(DISTINCT fwd_ret_20d) > 1
         THEN corr(standing, fwd_ret_20d) END AS ic
FROM (
    SELECT trade_date, fwd_ret_20d, unnest(['accum', 'anti_dist', 'persist', 'quiet']) AS factor,
        unnest([r_accum, r_anti_dist, r_persist, r_quiet]) AS standing
    FROM ranked_scores
    WHERE fwd_ret_20d IS NOT NULL
)
GROUP BY trade_date, factor
HAVING n_obs >= 3
