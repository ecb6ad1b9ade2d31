-- uses: price_rows
-- Each bar with figures over its frame, which is spelled out as a self-join.
SELECT this.*,
    sum(earlier.value_idr)::DOUBLE / count(earlier.value_idr) AS avg_value_20d,
    stddev_samp(earlier.ret_1d) AS vol_20d
FROM price_rows this
JOIN price_rows earlier ON earlier.ticker = this.ticker AND this.row_no - earlier.row_no BETWEEN 0 AND 19
GROUP BY ALL
