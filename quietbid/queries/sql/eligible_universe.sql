-- uses: score_history
SELECT ticker, trade_date, avg_value_20d, accum_score_20d FROM score_history
