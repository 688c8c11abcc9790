WITH cells (measure, value) AS (
    SELECT 'distance', distance FROM rides
    UNION ALL SELECT 'duration', duration FROM rides
    UNION ALL SELECT 'star_rating', star_rating FROM rides
),
centred AS (SELECT *, value - avg(value) OVER (PARTITION BY measure) AS difference FROM cells)
SELECT
    measure,
    (SELECT count(*) FROM rides) AS row_count,
    count(value) AS value_count,
    count(DISTINCT value) AS distinct_count,
    sum(value)::BIGINT AS total,
    sum(DISTINCT value)::BIGINT AS distinct_total,
    min(value) AS minimum,
    max(value) AS maximum,
    avg(value) AS mean,
    var_samp(value) AS variance_sample,
    var_pop(value) AS variance_population,
    stddev_samp(value) AS stddev_sample,
    stddev_pop(value) AS stddev_population,
    avg(difference ^ 3) / nullif(avg(difference ^ 2), 0) ^ 1.5 AS skewness,
    avg(difference ^ 4) / nullif(avg(difference ^ 2), 0) ^ 2 - 3 AS kurtosis
FROM (VALUES ('distance'), ('duration'), ('star_rating')) AS measures (measure)
LEFT JOIN centred USING (measure)
GROUP BY measure
