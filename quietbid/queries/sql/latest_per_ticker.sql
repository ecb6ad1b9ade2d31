-- uses: score_history
SELECT DISTINCT ON (ticker) * FROM score_history ORDER BY trade_date DESC
