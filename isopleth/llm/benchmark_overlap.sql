WITH texts AS (
    SELECT true AS is_item, row_number() OVER () AS row_no, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, row_number() OVER (), doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT is_item, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id::VARCHAR AS item_id, words, least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT item_id, size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items
), document_windows AS (
    SELECT row_no, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, (SELECT DISTINCT size FROM items) WHERE NOT is_item
), hit_words AS (
    SELECT row_no, item_id, unnest(range(place, place + size)) AS word
    FROM document_windows JOIN item_windows USING (size, phrase)
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE NOT is_item
