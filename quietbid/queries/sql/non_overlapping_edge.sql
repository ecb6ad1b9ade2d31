-- uses: label_outcomes
SELECT signal_label, (row_no % 20)::INT AS phase,
    count(*) AS n_obs, avg((r > 0)::INT) AS win_rate, avg(r) AS avg_fwd_ret_20d
FROM label_outcomes
GROUP BY ALL
