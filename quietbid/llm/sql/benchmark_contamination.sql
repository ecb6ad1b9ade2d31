WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size, array_to_string(words[place:place + 12], ' ') AS spelled
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS place FROM texts WHERE is_item)
    WHERE len(words) > 0
),
document_windows AS (
    SELECT id AS doc_id, size, generate_subscripts(windows, 1) AS place, unnest(windows) AS spelled
    FROM (
        SELECT id, size,
            [array_to_string(words[i:i + size - 1], ' ') FOR i IN generate_series(1, len(words) - size + 1)] AS windows
        FROM texts, (SELECT DISTINCT size FROM item_windows)
        WHERE NOT is_item
    )
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM document_windows JOIN item_windows USING (size, spelled)
),
per_document AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, ifnull(hit, 0) AS n_hit, ifnull(len(items), 0) AS n_items,
    sha256(ifnull(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN per_document ON id = per_document.doc_id
WHERE NOT is_item
