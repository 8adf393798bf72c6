WITH
texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT true, NULL, item_id::VARCHAR, text FROM benchmark
    )
),
item_windows AS (
    SELECT item_id, least(13, len(words)) AS size,
        unnest([words[i:i + 12] FOR i IN range(1, greatest(2, len(words) - 11))]) AS run
    FROM texts
    WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT doc_id, unnest([{'start': i, 'run': words[i:i + size - 1]} FOR i IN range(1, len(words) - size + 2)], max_depth := 2)
    FROM texts
    JOIN (SELECT DISTINCT size FROM item_windows) ON NOT is_item
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM document_windows JOIN item_windows USING (run)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
