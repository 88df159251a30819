"""Reference implementations of selected corpus queries in DuckDB SQL, not designed to scale."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), responses AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id)
                  AS response
    FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       if(response = page_id, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM responses
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 2], ' ')
                   FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_OVERLAP = r"""
WITH words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT doc_id, text FROM documents UNION BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(w), 10) AS width FROM words WHERE doc_id IS NULL AND len(w) > 0
), windows AS (
    SELECT doc_id, item_id, width,
           unnest(range(1, len(w) - width + 2)) AS place,
           unnest([array_to_string(w[i:i + width - 1], ' ')
                   FOR i IN range(1, len(w) - width + 2)]) AS phrase
    FROM words JOIN widths ON doc_id IS NOT NULL OR width = least(len(w), 10)
), hits AS (
    SELECT d.doc_id, i.item_id, d.place, d.width, d.place - i.place AS diagonal
    FROM windows d JOIN windows i USING (phrase) WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL
), chains AS (
    SELECT *, place - dense_rank() OVER (PARTITION BY doc_id, item_id, diagonal ORDER BY place)
                  AS chain
    FROM hits
), matches AS (
    SELECT doc_id, item_id::VARCHAR AS item, range(min(place), max(place + width)) AS covered
    FROM chains GROUP BY doc_id, item_id, diagonal, chain
)
SELECT doc_id,
       any_value(len(w)) AS n_words,
       len(list_distinct(flatten(list(covered)))) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(covered) > 0 AS contaminated,
       coalesce(max(len(covered)), 0) AS longest_match
FROM words LEFT JOIN matches USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""
