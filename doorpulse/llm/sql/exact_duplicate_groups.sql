WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(bare) AS text_sha256
FROM compared
WINDOW ranked AS (PARTITION BY bare ORDER BY size DESC, doc_id NULLS LAST)
