WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id, true, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, is_item, row_number() OVER () AS text_number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), placed AS (
    SELECT doc_id, item_id, is_item, width, text_number, len(words) AS n_words,
           unnest(words) AS word, unnest(range(len(words))) AS start
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), windows AS (
    SELECT doc_id, item_id, is_item, width, start,
           string_agg(word, ' ') OVER (
               PARTITION BY text_number, width ORDER BY start
               ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
           ) AS passage
    FROM placed
    QUALIFY start + width <= n_words
), hits AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i ON d.passage = i.passage AND i.is_item AND NOT d.is_item
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
WHERE NOT is_item
