WITH timed AS (
    SELECT
        *,
        try_strptime(regexp_extract(date_time, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M')
            AS ride_time
    FROM rides
)
SELECT
    id AS ride_id,
    try_cast(regexp_extract(id, '^\d{1,18}$') AS BIGINT) AS ride_number,
    printf('%010d', ride_number) AS padded_id,
    round(distance::DOUBLE * 100000 / 1609344) / 100 AS distance_miles,
    round(duration / 6) / 10 AS duration_minutes,
    ride_time::DATE AS ride_date,
    hour(ride_time)::INT AS hour_of_day,
    dayofweek(ride_time)::INT + 1 AS day_of_week,
    (star_rating > 4.5)::DOUBLE AS five_star
FROM timed
