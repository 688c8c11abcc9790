WITH timed AS (
    SELECT
        *,
        try_strptime(regexp_extract(date_time, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M')
            AS ride_time
    FROM rides
)
SELECT
    id AS ride_id,
    ride_time,
    count(*) OVER so_far AS running_rides,
    count(distance) OVER so_far AS running_measured,
    (sum(distance) OVER so_far)::BIGINT AS running_distance
FROM timed
WINDOW so_far AS (ORDER BY ride_time NULLS FIRST, id)
