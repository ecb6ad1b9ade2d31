-- uses: broker_sizing
FROM broker_sizing ORDER BY bandar_score DESC, ticker LIMIT 8
