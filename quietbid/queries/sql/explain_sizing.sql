-- uses: latest_per_ticker, kelly_fraction
SELECT ticker, signal_label, bandar_score, vol_20d, n_obs, win_rate, 1 - win_rate AS loss_rate,
    avg_win, avg_loss, payoff_ratio, kelly_raw,
    -- Quarter Kelly, halved per haircut and capped; then the caveats in order of precedence.
    round(if(kelly_raw > 0, least(0.10, 0.25 * kelly_raw * 0.5 ** haircuts), 0)::DECIMAL(38, 13), 4)::DOUBLE
        AS suggested_weight,
    CASE WHEN n_obs < 50 THEN 'INSUFFICIENT_SAMPLE'
         WHEN kelly_raw <= 0 THEN 'NO_EDGE'
         WHEN volatile THEN 'HIGH_VOLATILITY'
         ELSE 'OK' END AS sizing_caveat
FROM (
    SELECT *, (vol_20d > 0.05) IS TRUE AS volatile, (n_obs < 100)::INT + volatile::INT AS haircuts
    FROM latest_per_ticker JOIN kelly_fraction USING (signal_label)
)
