-- uses: ranks_by_floor
-- The score and label under each liquidity floor and weighting.
SELECT *,
    100 * (w[1] * r_accum + w[2] * r_anti_dist + w[3] * r_persist + w[4] * r_quiet) AS raw_score,
    round(raw_score::DECIMAL(38, 11), 2)::DOUBLE AS bandar_score,
    -- The label cuts.
    CASE WHEN raw_score >= 85 THEN 'STEALTH_ACCUMULATION'
         WHEN raw_score >= 70 THEN 'ACCUMULATION'
         WHEN raw_score <= 15 THEN 'DISTRIBUTION'
         ELSE 'NEUTRAL' END AS signal_label
FROM (
    SELECT *, unnest(['default', 'equal']) AS weighting,
        unnest([[0.40, 0.25, 0.20, 0.15], [0.25, 0.25, 0.25, 0.25]]::DOUBLE[][]) AS w
    FROM ranks_by_floor
)
