-- uses: score_history
SELECT signal_label, src_bandar_signal, count(*) AS n_days, count(stored) AS n_matched,
    count(*) / sum(count(*)) OVER (PARTITION BY signal_label) AS label_share, avg(src_bandar_score) AS avg_src_score
FROM score_history LEFT JOIN (SELECT DISTINCT *, true AS stored FROM stock_scores) USING (ticker, trade_date)
GROUP BY signal_label, src_bandar_signal
