-- Each ticker's distinct bars, numbered, with what lies before and after them.
-- Returns divide whole ten-thousandths, so that equal ratios are equal.
SELECT ticker, trade_date, close_price, volume_shares, value_idr,
    row_number() OVER history - 1 AS row_no,
    lag(close_price, 1) OVER history AS close_lag1,
    lag(close_price, 5) OVER history AS close_lag5,
    lag(close_price, 20) OVER history AS close_lag20,
    lead(close_price, 5) OVER history AS close_fwd5,
    lead(close_price, 20) OVER history AS close_fwd20,
    lag(trade_date, 20) OVER history AS base_date,
    lead(trade_date, 20) OVER history AS outcome_date,
    units / lag(divisor, 1) OVER history - 1 AS ret_1d,
    units / lag(divisor, 5) OVER history - 1 AS ret_5d,
    units / lag(divisor, 20) OVER history - 1 AS ret_20d,
    lead(units, 1) OVER history / divisor - 1 AS fwd_ret_1d,
    lead(units, 5) OVER history / divisor - 1 AS fwd_ret_5d,
    lead(units, 20) OVER history / divisor - 1 AS fwd_ret_20d
FROM (
    SELECT DISTINCT *, (close_price::DECIMAL(38, 4) * 10000)::BIGINT AS units, nullif(units, 0) AS divisor
    FROM market_data
)
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
