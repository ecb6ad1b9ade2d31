-- uses: label_outcomes
SELECT signal_label, count(r) AS n_obs, count(r) FILTER (r > 0) / count(r) AS win_rate,
    avg(r) FILTER (r > 0) AS avg_win, avg(abs(r)) FILTER (r <= 0) AS avg_loss,
    avg(r) AS avg_fwd_ret_20d, quantile_cont(r, 0.5) AS med_fwd_ret_20d
FROM label_outcomes
GROUP BY ALL
