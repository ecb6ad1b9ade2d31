-- uses: score_history, price_rows
-- Every score whose forward return r is known, with the day on which it became known.
SELECT ticker, trade_date, signal_label, row_no, outcome_date, s.fwd_ret_20d AS r
FROM score_history s JOIN price_rows USING (ticker, trade_date)
WHERE r IS NOT NULL
