WITH counts (table_name, column_name, counted) AS (
    SELECT 'rides', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM rides) ON *
    )
    UNION ALL
    SELECT 'drivers', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM drivers) ON *
    )
    UNION ALL
    SELECT 'riders', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM riders) ON *
    )
)
SELECT
    table_name,
    column_name,
    counted[1] AS row_count,
    counted[1] - counted[2] AS null_count,
    counted[3] + (null_count > 0)::INT AS distinct_count
FROM counts
