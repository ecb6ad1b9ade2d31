-- uses: net_buying_days
WITH RECURSIVE buyers AS (
    SELECT ticker, broker_code, list(trade_date) AS days FROM net_buying_days GROUP BY ALL
),
links AS (
    SELECT ticker, a.broker_code AS one, b.broker_code AS other, len(list_intersect(a.days, b.days)) AS shared
    FROM buyers a JOIN buyers b USING (ticker)
    WHERE one <> other AND shared >= 10 AND 5 * shared >= 2 * (len(a.days) + len(b.days) - shared)
),
reach (ticker, broker_code, reached) AS (
    SELECT ticker, one, one FROM links
    UNION
    SELECT reach.ticker, broker_code, other FROM reach JOIN links ON links.ticker = reach.ticker AND one = reached
)
SELECT ticker, broker_code, min(reached) AS ring_code, count(*) AS ring_size, any_value(len(days)) AS n_buying_days
FROM reach JOIN buyers USING (ticker, broker_code)
GROUP BY ALL
