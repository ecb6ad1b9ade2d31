-- uses: score_history
SELECT horizon, least(floor(bandar_score)::INT // 10 * 10, 90) AS band_start,
    count(*) AS n_obs, avg((r > 0)::INT) AS win_rate, avg(r) AS avg_ret, quantile_cont(r, 0.5) AS med_ret
FROM (SELECT bandar_score, unnest([5, 20]) AS horizon, unnest([fwd_ret_5d, fwd_ret_20d]) AS r FROM score_history)
WHERE r IS NOT NULL
GROUP BY ALL
