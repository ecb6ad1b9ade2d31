WITH texts AS (
    SELECT doc_id, source, ifnull(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
repeated_windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, generate_subscripts(windows, 1) AS place, unnest(windows) AS spelled
        FROM (SELECT doc_id, [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)] AS windows FROM texts)
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word FROM repeated_windows)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, source, len(words) AS n_words, ifnull(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        ifnull(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 30 * n_words OR 100 * n_dup_lines > 60 * len(lines) AS failed
    FROM texts LEFT JOIN repeats USING (doc_id)
),
hosts AS (
    SELECT source, count(*) AS documents, count(*) FILTER (failed) AS failures
    FROM measured WHERE source IS NOT NULL GROUP BY source
),
prior AS (
    SELECT mean, (variance / (mean * (1 - mean)) - noise) / (1 - noise) AS between_hosts,
        if(variance > 0 AND noise < 1 AND between_hosts > 0, least(greatest(1 / between_hosts - 1, 2), 1000), 1000) AS strength
    FROM (
        SELECT avg(failures / documents) AS mean, var_samp(failures / documents) AS variance, avg(1 / documents) AS noise
        FROM hosts
    )
),
verdicts AS (
    SELECT source, (failures + mean * strength) / (documents + strength) AS host_failure_rate,
        1 - host_failure_rate < 0.5 * (1 - mean) AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND NOT ifnull(rejected, false) AS kept, host_failure_rate, ifnull(rejected, false) AS host_rejected
FROM measured LEFT JOIN verdicts USING (source)
