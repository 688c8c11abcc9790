WITH days AS (
    SELECT
        try_strptime(regexp_extract(date_time, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M')
            ::DATE AS ride_date,
        count(*) AS rides,
        count(*) FILTER (cancelled <> 0) AS cancelled_rides,
        avg(duration) AS mean_duration,
        avg(star_rating) AS mean_rating
    FROM rides
    GROUP BY ride_date
)
SELECT
    days.*,
    mean_temperaturef,
    cloudcover,
    CASE
        WHEN precipitationin = 'T' THEN 0.00
        WHEN regexp_full_match(trim(precipitationin), '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(trim(precipitationin) AS DECIMAL(4, 2))
    END AS precipitation
FROM days
LEFT JOIN weather ON obs_date = ride_date
WHERE ride_date IS NOT NULL
