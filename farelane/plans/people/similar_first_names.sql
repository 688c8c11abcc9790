-- DuckDB counts edits in bytes, so every character beyond ASCII first becomes a single byte.
WITH names AS (
    SELECT DISTINCT
        first_name,
        levenshtein(regexp_replace(first_name, '[^[:ascii:]]', '?', 'g'), 'Brian')::INT
            AS edit_distance
    FROM riders
    WHERE first_name IS NOT NULL
)
SELECT row_number() OVER (ORDER BY edit_distance, first_name)::INT AS rank, *
FROM names
QUALIFY rank <= 20
