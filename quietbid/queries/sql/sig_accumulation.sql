-- uses: price_rows, price_frames
WITH smoothed AS (
    SELECT this.ticker, this.trade_date,
        sum((e.accumulation_score * 100)::INT) / (100 * count(e.accumulation_score)) AS accum_score_20d,
        sum((e.distribution_score * 100)::INT) / (100 * count(e.distribution_score)) AS dist_score_20d,
        sum((e.volume_score * 100)::INT) / (100 * count(e.volume_score)) AS volume_score_20d,
        count(*) FILTER (e.accumulation_score > e.distribution_score) AS persist_days_20d
    FROM price_rows this
    JOIN price_rows earlier ON earlier.ticker = this.ticker AND this.row_no - earlier.row_no BETWEEN 0 AND 19
    LEFT JOIN (SELECT DISTINCT * FROM expert_scores) e
        ON (e.ticker, e.trade_date) = (earlier.ticker, earlier.trade_date)
    GROUP BY ALL
)
SELECT p.ticker, p.trade_date, p.close_price, p.avg_value_20d, p.vol_20d, smoothed.* EXCLUDE (ticker, trade_date),
    p.ret_20d, p.ret_5d, p.fwd_ret_5d, p.fwd_ret_20d
FROM price_frames p JOIN smoothed USING (ticker, trade_date)
