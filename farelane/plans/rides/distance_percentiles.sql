WITH grouped AS (
    SELECT false AS is_total, coalesce(service, 'Car') AS service, distance FROM rides
    UNION ALL
    SELECT true, NULL, distance FROM rides
),
fenced AS (
    SELECT
        *,
        quantile_cont(distance::DOUBLE, 0.25) OVER box AS q1,
        quantile_cont(distance::DOUBLE, 0.5) OVER box AS median,
        quantile_cont(distance::DOUBLE, 0.75) OVER box AS q3,
        distance BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM grouped
    WHERE distance IS NOT NULL
    WINDOW box AS (PARTITION BY service)
)
SELECT
    is_total, service, count(*) AS rides,
    min(distance) AS minimum, q1, median, q3, max(distance) AS maximum,
    min(distance) FILTER (is_inside) AS whisker_low,
    max(distance) FILTER (is_inside) AS whisker_high,
    count(*) FILTER (NOT is_inside) AS outliers
FROM fenced
GROUP BY ALL
