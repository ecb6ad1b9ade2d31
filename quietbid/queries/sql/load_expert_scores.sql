-- uses: staged_records
SELECT f[1] AS ticker, f[2]::DATE AS trade_date,
    f[3]::DECIMAL(5, 2) AS accumulation_score, f[4]::DECIMAL(5, 2) AS distribution_score,
    f[5]::DECIMAL(5, 2) AS volume_score, f[6]::DECIMAL(5, 2) AS liquidity_score, f[7]::DECIMAL(5, 2) AS volatility_score
FROM staged_records
WHERE tbl = 'expert_scores' AND accepted
