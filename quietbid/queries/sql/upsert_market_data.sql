-- uses: extract_market_data
WITH changed AS (FROM extract_market_data EXCEPT FROM market_data)
SELECT *, 'INSERTED' AS merge_action FROM changed ANTI JOIN market_data USING (ticker, trade_date)
UNION ALL SELECT *, 'UPDATED' FROM changed SEMI JOIN market_data USING (ticker, trade_date)
UNION ALL SELECT DISTINCT *, 'UNCHANGED' FROM market_data ANTI JOIN changed USING (ticker, trade_date)
