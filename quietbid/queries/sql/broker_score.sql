-- uses: broker_flow_signals, price_rows
WITH universe AS (
    SELECT f.*, p.ret_20d, p.fwd_ret_20d,
        CASE WHEN total_value_20d <> 0 THEN foreign_net_20d / total_value_20d END AS accum_intensity
    FROM broker_flow_signals f JOIN price_rows p USING (ticker, trade_date)
    WHERE p.ret_20d IS NOT NULL
),
blended AS (
    SELECT *, 100 * (
        0.40 * percent_rank() OVER (one_day ORDER BY accum_intensity NULLS LAST)
        + 0.25 * percent_rank() OVER (one_day ORDER BY hhi_20d::DECIMAL(38, 13))
        + 0.20 * percent_rank() OVER (one_day ORDER BY top_buyer_persistence)
        + 0.15 * percent_rank() OVER (one_day ORDER BY ret_20d DESC)) AS raw_score
    FROM universe
    WINDOW one_day AS (PARTITION BY trade_date)
)
SELECT ticker, trade_date, close_price, accum_intensity, hhi_20d, top_buyer_code, top_buyer_persistence,
    ret_20d, fwd_ret_20d, vol_20d,
    round(raw_score::DECIMAL(38, 11), 2)::DOUBLE AS bandar_score,
    -- The label cuts.
    CASE WHEN raw_score >= 85 THEN 'STEALTH_ACCUMULATION'
         WHEN raw_score >= 70 THEN 'ACCUMULATION'
         WHEN raw_score <= 15 THEN 'DISTRIBUTION'
         ELSE 'NEUTRAL' END AS signal_label
FROM blended
