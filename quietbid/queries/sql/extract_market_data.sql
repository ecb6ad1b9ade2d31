-- uses: stream_price_upsert
SELECT * EXCLUDE (update_id, collected_at) FROM stream_price_upsert WHERE trade_date >= DATE '2024-02-01'
