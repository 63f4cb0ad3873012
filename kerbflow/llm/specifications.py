"""Brute-force DuckDB reference queries for the corpus jobs. Each reads from a view named ``documents``."""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 1], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words), 2))) AS place FROM split WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT one.doc_id AS source, other.doc_id AS target, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
),
links AS (
    SELECT source, target
    FROM common JOIN sizes AS one ON one.doc_id = source JOIN sizes AS other ON other.doc_id = target
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
),
reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, target FROM reach JOIN links ON source = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (SELECT *, place + 50 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM runs),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
