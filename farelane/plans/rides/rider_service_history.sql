WITH timed AS (
    SELECT
        * REPLACE (coalesce(service, 'Car') AS service),
        try_strptime(regexp_extract(date_time, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M')
            AS ride_time
    FROM rides
)
SELECT
    rider_id,
    date_trunc('month', ride_time)::DATE AS month,
    list(service ORDER BY ride_time, id) AS services,
    list_sort(list(DISTINCT service)) AS distinct_services,
    first(distance ORDER BY ride_time, id) AS first_distance,
    last(distance ORDER BY ride_time, id) AS last_distance,
    last(distance ORDER BY ride_time, id) FILTER (distance IS NOT NULL) AS last_known_distance
FROM timed
WHERE rider_id IS NOT NULL AND ride_time IS NOT NULL
GROUP BY ALL
