WITH counts (table_name, key_name, row_count, filled_count, distinct_count) AS (
    SELECT 'rides', 'id', count(*), count(id), count(DISTINCT id) FROM rides
    UNION ALL
    SELECT 'drivers', 'id', count(*), count(id), count(DISTINCT id) FROM drivers
    UNION ALL
    SELECT 'riders', 'id', count(*), count(id), count(DISTINCT id) FROM riders
    UNION ALL
    SELECT 'demographics', 'block_group', count(*), count(block_group), count(DISTINCT block_group)
    FROM demographics
    UNION ALL
    SELECT 'weather', 'obs_date', count(*), count(obs_date), count(DISTINCT obs_date) FROM weather
    UNION ALL
    SELECT 'ride_reviews', 'ride_id', count(*), count(ride_id), count(DISTINCT ride_id)
    FROM ride_reviews
    UNION ALL
    SELECT
        'ride_routes', 'ride_id,step_id', count(*),
        count(*) FILTER (ride_id IS NOT NULL AND step_id IS NOT NULL),
        count(DISTINCT (ride_id, step_id)) FILTER (ride_id IS NOT NULL AND step_id IS NOT NULL)
    FROM ride_routes
)
SELECT *, row_count = filled_count AND filled_count = distinct_count AS is_primary_key
FROM counts
