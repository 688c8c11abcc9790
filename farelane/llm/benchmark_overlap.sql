WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
lengths AS (
    SELECT list(DISTINCT least(len(words), 10)) FROM texts WHERE is_item AND len(words) > 0
),
sized AS (
    SELECT *, unnest(if(is_item, [least(len(words), 10)], (FROM lengths))) AS size
    FROM texts
    WHERE len(words) > 0
),
windows AS (
    SELECT is_item, id, size, unnest(starts) AS start,
        unnest([array_to_string(words[s:s + size - 1], ' ') FOR s IN starts]) AS passage
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts FROM sized)
),
hits AS (
    SELECT own.id, item.id::VARCHAR AS item, unnest(range(own.start, own.start + own.size)) AS word
    FROM windows AS own
    JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT own.is_item
),
summed AS (
    SELECT
        id,
        count(DISTINCT word) AS n_hit,
        count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(summed.n_hit, 0) AS n_hit,
    coalesce(summed.n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    summed.n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN summed USING (id)
WHERE NOT is_item
