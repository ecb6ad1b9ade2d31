SELECT file_path AS relative_path, sum(strlen(line_text) + 1)::BIGINT AS size_bytes
FROM staged_lines
WHERE ends_with(lower(file_path), '.yaml')
GROUP BY file_path
