WITH timed AS (
    SELECT
        *,
        try_strptime(regexp_extract(date_time, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M')
            AS ride_time
    FROM rides
)
SELECT
    id AS ride_id,
    driver_id,
    star_rating,
    avg(star_rating) OVER (history ROWS 4 PRECEDING) AS moving_rating,
    row_number() OVER history = count(*) OVER (PARTITION BY driver_id) AS is_latest,
    avg(star_rating) OVER (PARTITION BY driver_id) AS driver_mean_rating
FROM timed
WHERE driver_id IS NOT NULL
WINDOW history AS (PARTITION BY driver_id ORDER BY ride_time NULLS FIRST, id)
