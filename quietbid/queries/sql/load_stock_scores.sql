-- uses: staged_records
SELECT f[1] AS ticker, f[2]::DATE AS trade_date, f[3]::DECIMAL(5, 2) AS final_score, f[4] AS final_signal,
    f[5]::DECIMAL(5, 2) AS src_bandar_score, f[6] AS src_bandar_signal, f[7] AS src_smart_money_label
FROM staged_records
WHERE tbl = 'stock_scores' AND accepted
