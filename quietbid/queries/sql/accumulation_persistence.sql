-- uses: sig_accumulation
SELECT ticker, trade_date, persist_days_20d FROM sig_accumulation
