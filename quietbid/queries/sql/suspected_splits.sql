WITH closes AS (
    SELECT ticker, trade_date, close_price,
        lag(trade_date) OVER history AS prev_date,
        lag(close_price) OVER history AS previous_close,
        ifnull(lag(close_price, 2) OVER history, previous_close) AS older_close,
        ifnull(lead(close_price) OVER history, close_price) AS next_close,
        previous_close::DOUBLE / close_price::DOUBLE AS fall,
        greatest(close_price, previous_close)::DOUBLE / least(close_price, previous_close)::DOUBLE AS jump
    FROM (SELECT DISTINCT * FROM market_data WHERE close_price > 0)
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
),
listed AS (
    SELECT ticker, trade_date, product(split_ratio::DOUBLE ORDER BY ex_date) AS listed_ratio
    FROM closes JOIN (SELECT DISTINCT * FROM corporate_actions WHERE split_ratio > 0) USING (ticker)
    WHERE ex_date > prev_date AND ex_date <= trade_date
    GROUP BY ALL
)
SELECT ticker, trade_date, prev_date, previous_close, close_price,
    round(jump)::BIGINT AS factor, close_price > previous_close AS is_reverse, listed_ratio,
    ifnull(abs(fall / listed_ratio - 1) <= 0.1 AND abs(ln(fall / listed_ratio)) < abs(ln(fall)), false) AS confirmed
FROM closes LEFT JOIN listed USING (ticker, trade_date)
WHERE confirmed OR factor >= 2 AND abs(jump / factor - 1) <= 0.1
    AND abs(older_close - previous_close) <= abs(older_close - close_price)
    AND abs(next_close - close_price) <= abs(next_close - previous_close)
