WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), phrases AS (
    SELECT row_no, unnest(range(1, len(words) - 33)) AS place,
        unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS phrase
    FROM split
), removed AS (
    SELECT DISTINCT row_no, unnest(range(place, place + 35)) AS place
    FROM phrases WHERE phrase IN (SELECT phrase FROM phrases GROUP BY phrase HAVING count(*) > 1)
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT row_no, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM split)
    ANTI JOIN removed USING (row_no, place)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_no)
