WITH timed AS (
    SELECT
        *,
        try_strptime(regexp_extract(date_time, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M')
            AS ride_time
    FROM rides
),
names (x_name, y_name) AS (
    VALUES ('distance', 'duration'), ('distance', 'hour'), ('duration', 'hour')
),
points (x_name, y_name, x, y) AS (
    SELECT 'distance', 'duration', distance, duration FROM timed
    UNION ALL SELECT 'distance', 'hour', distance, hour(ride_time) FROM timed
    UNION ALL SELECT 'duration', 'hour', duration, hour(ride_time) FROM timed
)
SELECT
    x_name,
    y_name,
    regr_count(y, x)::BIGINT AS pairs,
    nullif(corr(y, x), 'NaN') AS correlation,
    covar_samp(y, x) AS covariance_sample,
    covar_pop(y, x) AS covariance_population,
    nullif(regr_slope(y, x), 'NaN') AS slope,
    nullif(regr_intercept(y, x), 'NaN') AS intercept
FROM names
LEFT JOIN points USING (x_name, y_name)
GROUP BY x_name, y_name
