WITH typed AS (
    SELECT student <> 0 AS rider_student, coalesce(service, 'Car') AS service, distance
    FROM rides
    LEFT JOIN riders ON riders.id = rides.rider_id
),
cells AS (
    SELECT rider_student, unnest((SELECT list(DISTINCT service) FROM typed)) AS service
    FROM (SELECT DISTINCT rider_student FROM typed)
)
SELECT
    cells.rider_student,
    cells.service,
    dense_rank() OVER (ORDER BY cells.service)::INT AS position,
    count(typed.service) AS rides,
    avg(distance) AS mean_distance
FROM cells
LEFT JOIN typed
    ON typed.service = cells.service
    AND typed.rider_student IS NOT DISTINCT FROM cells.rider_student
GROUP BY cells.rider_student, cells.service
