-- uses: net_buying_days, price_rows
SELECT broker_code, count(*) AS n_obs, avg((fwd_ret_20d > 0)::INT) AS win_rate, avg(fwd_ret_20d) AS avg_fwd_ret_20d,
    sum(bought * fwd_ret_20d) / sum(bought) AS weighted_fwd_ret_20d, quantile_cont(fwd_ret_20d, 0.5) AS med_fwd_ret_20d
FROM net_buying_days JOIN price_rows USING (ticker, trade_date)
WHERE fwd_ret_20d IS NOT NULL
GROUP BY broker_code
