-- uses: ranked_scores
SELECT ticker, trade_date, close_price, accum_score_20d, dist_score_20d, persist_days_20d, ret_20d,
    fwd_ret_5d, fwd_ret_20d, avg_value_20d, vol_20d, bandar_score, signal_label
FROM ranked_scores
