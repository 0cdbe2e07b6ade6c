"""Independent DuckDB reference SQL that the tests use to verify corpus query results."""

EXACT_DUPLICATES_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(bare) AS text_sha256
FROM bare
WINDOW preferred AS (PARTITION BY bare ORDER BY n_chars DESC, doc_id NULLS LAST)
"""
