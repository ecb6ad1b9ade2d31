-- uses: ranked_scores
SELECT ticker, trade_date, raw_score, bandar_score, signal_label FROM ranked_scores
