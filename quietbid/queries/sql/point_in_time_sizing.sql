-- uses: score_history, label_outcomes
WITH evidence AS (
    SELECT asked.trade_date, asked.signal_label, count(r) AS n_obs, avg((r > 0)::INT) AS p,
        p - (1 - p) * nullif(avg(-r) FILTER (r <= 0), 0) / avg(r) FILTER (r > 0) AS kelly_raw
    FROM (SELECT DISTINCT trade_date, signal_label FROM score_history) asked
    LEFT JOIN label_outcomes known ON known.signal_label = asked.signal_label AND outcome_date <= asked.trade_date
    GROUP BY asked.trade_date, asked.signal_label
)
SELECT ticker, trade_date, signal_label, n_obs, kelly_raw,
    -- Quarter Kelly, halved per haircut and capped; then the caveats in order of precedence.
    round(if(kelly_raw > 0, least(0.10, 0.25 * kelly_raw * 0.5 ** haircuts), 0)::DECIMAL(38, 13), 4)::DOUBLE
        AS suggested_weight,
    CASE WHEN n_obs < 50 THEN 'INSUFFICIENT_SAMPLE'
         WHEN kelly_raw <= 0 THEN 'NO_EDGE'
         WHEN volatile THEN 'HIGH_VOLATILITY'
         ELSE 'OK' END AS sizing_caveat
FROM (
    SELECT *, (vol_20d > 0.05) IS TRUE AS volatile, (n_obs < 100)::INT + volatile::INT AS haircuts
    FROM score_history JOIN evidence USING (trade_date, signal_label)
)
