WITH cells (table_name, column_name, value) AS (
    SELECT 'rides', name, try_cast(value AS DOUBLE)
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM rides) ON *)
    UNION ALL
    SELECT 'drivers', name, try_cast(value AS DOUBLE)
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM drivers) ON *)
    UNION ALL
    SELECT 'riders', name, try_cast(value AS DOUBLE)
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM riders) ON *)
)
SELECT
    table_name,
    column_name,
    count(value) AS count,
    avg(value) AS mean,
    stddev_samp(value) AS deviation,
    min(value) AS minimum,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS maximum
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('rides', 'drivers', 'riders') AND numeric_precision IS NOT NULL
GROUP BY table_name, column_name
