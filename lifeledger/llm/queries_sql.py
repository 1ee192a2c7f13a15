"""DuckDB equivalents of the corpus reports that can be expressed in SQL."""

_LOWERCASE_TEXT = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)"""

EXACT_DUPLICATES = f"""
SELECT doc_id,
       max(doc_id) OVER equals AS keep_id,
       count(*) OVER equals AS group_size,
       row_number() OVER (equals ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS lowered FROM documents)
WINDOW equals AS (PARTITION BY lowered)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER reading, lead(word, 2) OVER reading) AS shingle
    FROM placed
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 2) OVER reading IS NOT NULL
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id,
       coalesce(n, 0) AS n_shingles,
       min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""
