-- uses: ticker_lookup, latest_per_ticker
-- DuckDB's levenshtein counts bytes, so the three kinds of edit are tried at every character.
SELECT a AS asked_ticker, t AS suggested_ticker, n_requests
FROM (SELECT asked_ticker AS a, count(*) AS n_requests FROM ticker_lookup WHERE NOT found AND a <> '' GROUP BY ALL)
JOIN (SELECT ticker AS t FROM latest_per_ticker) ON abs(length(a) - length(t)) <= 1
WHERE list_bool_or([
    left(a, i - 1) = left(t, i - 1)
        AND (substr(a, i + 1) IN (substr(t, i), substr(t, i + 1)) OR substr(a, i) = substr(t, i + 1))
    FOR i IN generate_series(1, least(length(a), length(t)) + 1)
])
