WITH grouped AS (
    SELECT student <> 0 AS rider_student, sex AS rider_gender, distance, duration
    FROM rides
    LEFT JOIN riders ON riders.id = rides.rider_id
)
SELECT
    grouping(rider_student, rider_gender)::INT AS grouping_level,
    rider_student,
    rider_gender,
    count(*) AS rides,
    count(distance) AS distance_count,
    avg(distance) AS mean_distance,
    stddev_samp(distance) AS stddev_distance,
    nullif(corr(distance, duration), 'NaN') AS correlation
FROM grouped
GROUP BY CUBE (rider_student, rider_gender)
