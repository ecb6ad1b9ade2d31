-- Every staged record with its fields as text, and whether the load accepts it.
WITH layouts (tbl, kinds) AS (
    VALUES
        ('market_data', ['ticker', 'date', 'price', 'price', 'price', 'price', 'amount', 'amount']),
        ('expert_scores', ['ticker', 'date', 'score', 'score', 'score', 'score', 'score']),
        ('stock_scores', ['ticker', 'date', 'score', 'text 20', 'score', 'text 50', 'text 20']),
        ('issuers', ['ticker', 'text 300', 'text 100', 'text 100', 'amount', 'percent', 'flag', 'flag'])
),
split AS (
    SELECT file_path, tbl, kinds, line_text,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw,
        [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN raw] AS unquoted,
        [if(field IN ('', 'NULL', 'null', 'NaN'), NULL, field) FOR field IN unquoted] AS f
    FROM staged_lines JOIN layouts ON tbl = regexp_extract(file_path, '^stage/[^/]+/([^/]+)\.csv$', 1)
    WHERE line_no > 1 AND line_text <> ''
)
SELECT file_path, tbl, line_text, f,
    array_to_string(raw, ',') = line_text AND len(f) = len(kinds) AND list_bool_and([
        CASE WHEN f[i] IS NULL THEN kinds[i] NOT IN ('ticker', 'date')
             WHEN kinds[i] = 'ticker' THEN length(f[i]) <= 10
             WHEN kinds[i] LIKE 'text %' THEN length(f[i]) <= try_cast(kinds[i][6:] AS INT)
             WHEN kinds[i] = 'flag' THEN lower(f[i]) IN ('true', 'false', '1', '0')
             WHEN kinds[i] = 'date' THEN length(f[i]) = 10 AND f[i] IS NOT DISTINCT FROM try_cast(f[i] AS DATE)::VARCHAR
             WHEN NOT regexp_full_match(f[i], '[+-]?(\d+\.?\d*|\.\d+)') THEN false
             WHEN kinds[i] = 'price' THEN try_cast(f[i] AS DECIMAL(18, 4)) IS NOT NULL
             WHEN kinds[i] = 'score' THEN try_cast(f[i] AS DECIMAL(5, 2)) IS NOT NULL
             WHEN kinds[i] = 'percent' THEN try_cast(f[i] AS DECIMAL(9, 4)) IS NOT NULL
             ELSE try_cast(f[i] AS DECIMAL(38, 0)) IS NOT NULL END
        FOR i IN generate_series(1, len(kinds))
    ]) AS accepted
FROM split
