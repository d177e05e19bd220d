"""DuckDB SQL reference implementations of the queries that have exact results.

These are test oracles: they are not designed to scale, and no job runs them.
"""

from __future__ import annotations

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), hashed AS (
    SELECT *, CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + CAST(CAST(bits[i:i + 4] AS BIT) AS INTEGER)]
           FOR i IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM hashed
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT * EXCLUDE text, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS width, words[start:start + 9] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS start FROM texts)
    WHERE item_id IS NOT NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
           list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
          FROM runs JOIN windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, 1 + greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached) AS component_id
FROM sets JOIN reach USING (doc_id)
GROUP BY ALL
"""
