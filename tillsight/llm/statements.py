"""Brute-force DuckDB SQL reference implementations of two queries, used by the tests to verify their results."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place = 1 OR place + 3 <= n
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept, count(*) AS group_size
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_OVERLAP = rf"""
WITH texts AS (
    SELECT *, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark
    )
),
placed AS (
    SELECT id, is_item, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY id, is_item ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
),
windows AS (SELECT id::VARCHAR AS item_id, run FROM runs WHERE is_item AND (place = 1 OR place + 12 <= n)),
widths AS (SELECT list(DISTINCT len(run)) FROM windows),
tried AS (SELECT id, place, run, unnest((FROM widths)) AS width FROM runs WHERE NOT is_item),
hits AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS place
    FROM tried JOIN windows ON tried.run[1 : width] = windows.run
),
found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
"""
