WITH grouped AS (
    SELECT student <> 0 AS rider_student, coalesce(service, 'Car') AS service, distance
    FROM rides
    LEFT JOIN riders ON riders.id = rides.rider_id
)
SELECT
    rider_student,
    service,
    grouping(rider_student)::INT AS student_rolled_up,
    grouping(service)::INT AS service_rolled_up,
    count(*) AS rides,
    count(distance) AS distance_count,
    avg(distance) AS mean_distance,
    stddev_samp(distance) AS stddev_distance
FROM grouped
GROUP BY ROLLUP (rider_student, service)
