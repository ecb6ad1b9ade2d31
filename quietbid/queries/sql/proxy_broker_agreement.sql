-- uses: score_history, broker_score
SELECT ifnull(p.signal_label, 'UNSCORED') AS proxy_label, ifnull(b.signal_label, 'UNSCORED') AS broker_label,
    count(*) AS n_days, count(DISTINCT ticker) AS n_tickers,
    avg(abs(p.bandar_score - b.bandar_score)) AS avg_abs_score_gap,
    avg(ifnull(b.fwd_ret_20d, p.fwd_ret_20d)) AS avg_fwd_ret_20d
FROM score_history p FULL JOIN broker_score b USING (ticker, trade_date)
GROUP BY ALL
