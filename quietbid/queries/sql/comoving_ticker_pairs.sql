-- uses: score_history, price_rows
-- All pairs are compared. On a market of over 1,024 series the Spark query may miss a few of them.
WITH period AS (SELECT DISTINCT trade_date FROM market_data ORDER BY trade_date DESC LIMIT 60),
scored AS (SELECT DISTINCT ticker FROM score_history),
series AS (
    SELECT ticker, trade_date, ifnull(ret_1d, 0) AS r
    FROM (SELECT ticker, unnest((SELECT list(trade_date) FROM period)) AS trade_date FROM scored)
    LEFT JOIN price_rows USING (ticker, trade_date)
    WINDOW whole AS (PARTITION BY ticker)
    QUALIFY count(ret_1d) OVER whole >= 40 AND min(r) OVER whole < max(r) OVER whole
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, corr(a.r, b.r) AS correlation
FROM series a JOIN series b ON a.trade_date = b.trade_date AND a.ticker < b.ticker
GROUP BY ALL
HAVING correlation >= 0.7
