-- uses: price_rows
WITH levels AS (
    SELECT DISTINCT trade_date AS day, close_level
    FROM index_daily
    WHERE index_code = 'BROAD' AND close_level IS NOT NULL
)
SELECT ticker, trade_date, base_date, ret_20d,
    at_end.close_level / nullif(at_base.close_level, 0) - 1 AS index_ret,
    (1 + ret_20d) / nullif(1 + index_ret, 0) AS relative_strength
FROM (FROM price_rows WHERE row_no >= 20) bars
ASOF LEFT JOIN levels at_end ON bars.trade_date >= at_end.day
ASOF LEFT JOIN levels at_base ON bars.base_date >= at_base.day
