-- uses: staged_records
SELECT file_path, parse_filename(file_path, true) AS tbl,
    count(accepted) AS n_records,
    count(*) FILTER (accepted) AS n_loaded,
    count(*) FILTER (NOT accepted) AS n_rejected
FROM (SELECT DISTINCT file_path FROM staged_lines) LEFT JOIN staged_records USING (file_path)
WHERE regexp_full_match(file_path, 'stage/[^/]+/(market_data|expert_scores|stock_scores|issuers)\.csv')
GROUP BY file_path
