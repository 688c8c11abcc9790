WITH cells (column_name, category) AS (
    SELECT 'service', service FROM rides
    UNION ALL SELECT 'cancelled', cancelled::VARCHAR FROM rides
    UNION ALL SELECT 'star_rating', star_rating::VARCHAR FROM rides
    UNION ALL SELECT 'vehicle_make', vehicle_make FROM drivers
    UNION ALL SELECT 'student', student::VARCHAR FROM drivers
)
SELECT
    column_name,
    category,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM cells
GROUP BY column_name, category
