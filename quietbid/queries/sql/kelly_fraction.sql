-- uses: signal_edge
SELECT signal_label, n_obs, win_rate, avg_win, avg_loss,
    CASE WHEN avg_loss > 0 THEN avg_win / avg_loss END AS payoff_ratio,
    win_rate - (1 - win_rate) / payoff_ratio AS kelly_raw,
    if(kelly_raw > 0, kelly_raw, 0) AS kelly_full
FROM signal_edge
