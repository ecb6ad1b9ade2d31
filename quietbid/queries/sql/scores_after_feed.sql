-- uses: upsert_market_data
-- The score history rebuilt in full from the merged prices.
WITH market_data AS (SELECT * EXCLUDE (merge_action) FROM upsert_market_data)
FROM ({{score_history}})
