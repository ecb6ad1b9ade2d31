-- uses: sig_accumulation
SELECT ticker, trade_date, COLUMNS('_score_20d') FROM sig_accumulation
