-- uses: point_in_time_sizing, price_rows
WITH days AS (
    SELECT trade_date, count(weight) AS n_positions, ifnull(sum(weight), 0) AS total_weight,
        ifnull(sum(weight * fwd_ret_1d), 0) / greatest(total_weight, 1) AS day_return
    FROM (SELECT *, if(sizing_caveat = 'OK', nullif(suggested_weight, 0), NULL) AS weight FROM point_in_time_sizing)
    JOIN price_rows USING (ticker, trade_date)
    GROUP BY trade_date
)
SELECT *, 1 - equity / greatest(1, max(equity) OVER (ORDER BY trade_date)) AS drawdown
FROM (SELECT *, product(1 + day_return) OVER (ORDER BY trade_date) AS equity FROM days)
