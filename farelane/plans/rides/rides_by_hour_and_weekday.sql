WITH timed AS (
    SELECT
        duration,
        try_strptime(regexp_extract(date_time, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M')
            AS ride_time
    FROM rides
)
SELECT
    isodow(ride_time)::INT - 1 AS weekday,
    hour(ride_time)::INT AS hour_of_day,
    dayofweek(ride_time)::INT + 1 AS day_of_week,
    count(*) AS rides,
    count(duration) AS duration_count,
    avg(duration) AS mean_duration
FROM timed
GROUP BY ALL
