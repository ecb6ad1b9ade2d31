-- uses: sector_distribution_warning
SELECT * EXCLUDE (sector_rank) FROM sector_distribution_warning ORDER BY bandar_score, ticker LIMIT 20
