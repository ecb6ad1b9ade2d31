SELECT ticker, stock_name AS company_name, sector, industry AS sub_sector, true AS is_active
FROM stocks
WHERE stocks.is_active = 1
