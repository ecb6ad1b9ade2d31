-- uses: ranked_scores
SELECT ticker, trade_date, COLUMNS('^r_') FROM ranked_scores
