-- uses: broker_score, broker_signal_edge
SELECT ticker, bandar_score, signal_label, top_buyer_code, n_obs,
    round(p::DECIMAL(38, 13), 3)::DOUBLE AS win_rate,
    round(b::DECIMAL(38, 13), 3)::DOUBLE AS payoff,
    round(f::DECIMAL(38, 13), 4)::DOUBLE AS kelly_full,
    round(least(0.10, 0.25 * f * 0.5 ** haircuts)::DECIMAL(38, 13), 4)::DOUBLE AS suggested_weight
FROM (
    SELECT *, win_rate AS p, CASE WHEN avg_loss > 0 THEN avg_win / avg_loss END AS b, greatest(p - (1 - p) / b, 0) AS f,
        (n_obs < 100)::INT + ((vol_20d > 0.05) IS TRUE)::INT AS haircuts
    FROM (SELECT DISTINCT ON (ticker) * FROM broker_score ORDER BY trade_date DESC)
    JOIN broker_signal_edge USING (signal_label)
)
