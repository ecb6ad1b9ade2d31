-- uses: broker_score
SELECT signal_label, count(r) AS n_obs, count(r) FILTER (r > 0) / count(r) AS win_rate,
    avg(r) FILTER (r > 0) AS avg_win, avg(abs(r)) FILTER (r <= 0) AS avg_loss
FROM (SELECT signal_label, fwd_ret_20d AS r FROM broker_score WHERE r IS NOT NULL)
GROUP BY ALL
