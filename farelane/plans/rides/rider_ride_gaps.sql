WITH timed AS (
    SELECT
        id AS ride_id,
        rider_id,
        try_strptime(regexp_extract(date_time, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M')
            AS ride_time
    FROM rides
),
gaps AS (
    SELECT
        *,
        lag(ride_time) OVER (PARTITION BY rider_id ORDER BY ride_time, ride_id) AS previous_time,
        (ride_time::DATE - previous_time::DATE)::INT AS days_since_previous
    FROM timed
    WHERE rider_id IS NOT NULL AND ride_time IS NOT NULL
)
SELECT *, avg(days_since_previous) OVER (PARTITION BY rider_id) AS rider_mean_days
FROM gaps
