WITH points AS (
    SELECT
        ride_id,
        try_cast(regexp_extract(step_id, '^\s*[+-]?\d+\s*$') AS INT) AS step,
        nullif(distance, -9) AS step_distance,
        nullif(duration, -9) AS step_duration
    FROM (SELECT DISTINCT * FROM ride_routes)
)
SELECT
    *,
    (sum(step_distance) OVER so_far)::BIGINT AS distance_so_far,
    (sum(step_duration) OVER so_far)::BIGINT AS duration_so_far
FROM points
WHERE ride_id IS NOT NULL AND step IS NOT NULL
WINDOW so_far AS (PARTITION BY ride_id ORDER BY step)
