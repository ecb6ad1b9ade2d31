SELECT DISTINCT ticker, trade_date, close_price, accumulation_score, distribution_score, volume_score,
    ((accumulation_score > distribution_score) IS TRUE)::INT AS net_accum_day
FROM market_data LEFT JOIN expert_scores USING (ticker, trade_date)
