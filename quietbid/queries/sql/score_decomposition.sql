-- uses: ranked_scores
SELECT ticker, trade_date, bandar_score, signal_label,
    40 * r_accum AS pts_accum, 25 * r_anti_dist AS pts_anti_dist,
    20 * r_persist AS pts_persist, 15 * r_quiet AS pts_quiet
FROM ranked_scores
