-- uses: signal_edge, kelly_fraction
SELECT signal_label, k.n_obs, k.win_rate, payoff_ratio, avg_fwd_ret_20d, kelly_raw,
    if(k.n_obs < 50, 'INSUFFICIENT_SAMPLE', if(kelly_raw <= 0, 'NO_EDGE', 'OK')) AS verdict
FROM kelly_fraction k JOIN signal_edge USING (signal_label)
