-- uses: scores_by_setting
SELECT min_value, weighting, signal_label, count(*) AS n_obs, avg((r > 0)::INT) AS win_rate, avg(r) AS avg_fwd_ret_20d,
    win_rate - (1 - win_rate) * nullif(avg(-r) FILTER (r <= 0), 0) / avg(r) FILTER (r > 0) AS kelly_raw
FROM (SELECT *, fwd_ret_20d AS r FROM scores_by_setting WHERE r IS NOT NULL)
GROUP BY min_value, weighting, signal_label
