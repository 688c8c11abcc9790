WITH cells AS (
    SELECT 'rides' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM rides) ON * INTO NAME column_name VALUE text)
    UNION ALL
    SELECT 'drivers', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM drivers) ON *)
    UNION ALL
    SELECT 'riders', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM riders) ON *)
),
sizes (table_name, row_count) AS (
    SELECT 'rides', count(*) FROM rides
    UNION ALL SELECT 'drivers', count(*) FROM drivers
    UNION ALL SELECT 'riders', count(*) FROM riders
),
shapes AS (
    SELECT
        *,
        regexp_full_match(text, '[+-]?\d+') AS is_whole,
        regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
        regexp_full_match(text, '\d{4}-\d\d-\d\d') AS is_day,
        regexp_full_match(text, '\d{4}-\d\d-\d\d[ T].+') AS is_time
    FROM cells
    WHERE text <> ''
),
fitting AS (
    SELECT
        table_name,
        column_name,
        CASE
            WHEN bool_and(is_whole AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(is_number) THEN 'double'
            WHEN bool_and(is_day AND try_cast(text AS DATE) IS NOT NULL) THEN 'date'
            WHEN bool_and(is_time AND try_cast(text AS TIMESTAMP) IS NOT NULL) THEN 'timestamp'
        END AS narrowest
    FROM shapes
    GROUP BY table_name, column_name
)
SELECT
    table_name, column_name, ordinal_position::INT AS position,
    coalesce(narrowest, 'string') AS inferred_type, row_count
FROM information_schema.columns
JOIN sizes USING (table_name)
LEFT JOIN fitting USING (table_name, column_name)
