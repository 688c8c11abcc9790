WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingled AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[s:s + 2], ' ')
        FOR s IN range(1, greatest(len(words) - 1, 2))
        IF len(words) > 0
    ]) AS shingles
    FROM worded
),
members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
),
links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM members AS own
    JOIN members AS other ON other.shingle = own.shingle AND other.doc_id <> own.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 90 * (own.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = target
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    (SELECT min(target) FROM reached WHERE reached.doc_id = shingled.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = shingled.doc_id) AS n_links
FROM shingled
