WITH spanned AS (
    SELECT
        distance::BIGINT AS x, min(distance) OVER () AS x_low, max(x) OVER () - x_low AS x_span,
        duration::BIGINT AS y, min(duration) OVER () AS y_low, max(y) OVER () - y_low AS y_span
    FROM rides
    WHERE distance IS NOT NULL AND duration IS NOT NULL
),
binned AS (
    SELECT
        least(100 * (x - x_low) // greatest(x_span, 1), 99)::INT AS distance_bin,
        least(100 * (y - y_low) // greatest(y_span, 1), 99)::INT AS duration_bin,
        x_low + distance_bin * x_span / 100 AS distance_start,
        y_low + duration_bin * y_span / 100 AS duration_start
    FROM spanned
)
SELECT *, count(*) AS rides
FROM binned
GROUP BY ALL
