SELECT file_path[:-5] || '.csv' AS csv_path,
    array_to_string([
        CASE WHEN field = 'NULL' THEN ''
             WHEN regexp_matches(field, '[,"]') THEN '"' || replace(field, '"', '""') || '"'
             ELSE field END
        FOR field IN string_split(line_text, chr(9))
    ], ',') AS csv_line
FROM staged_lines
WHERE regexp_full_match(file_path, 'export/[^/]+/[^/]*\.tsv')
