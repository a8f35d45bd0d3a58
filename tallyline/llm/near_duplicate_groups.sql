-- The near-duplicate groups, from an exact comparison of all documents that share a shingle.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM worded
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
