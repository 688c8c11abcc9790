WITH timed AS (
    SELECT
        unnest(['rider', 'driver']) AS role,
        unnest([rider_id, driver_id]) AS person_id,
        try_strptime(regexp_extract(date_time, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M')
            ::DATE AS day
    FROM rides
),
gaps AS (
    SELECT role, person_id, day - lag(day) OVER (PARTITION BY role, person_id ORDER BY day) AS days
    FROM timed
    WHERE person_id IS NOT NULL AND day IS NOT NULL
),
people AS (
    SELECT role, person_id, count(*) AS rides, avg(days) AS mean_days
    FROM gaps
    GROUP BY role, person_id
    HAVING count(*) > 1
)
SELECT
    role,
    board,
    row_number() OVER (
        PARTITION BY role, board ORDER BY if(board = 'shortest', mean_days, -mean_days), person_id
    )::INT AS rank,
    person_id,
    rides,
    mean_days
FROM (SELECT unnest(['shortest', 'longest']) AS board, * FROM people)
QUALIFY rank <= 10
