-- uses: staged_records
SELECT file_path, tbl, line_text FROM staged_records WHERE NOT accepted
