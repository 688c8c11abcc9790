WITH spanned AS (
    SELECT
        student, sex, distance,
        min(distance::BIGINT) OVER () AS low, max(distance) OVER () - low AS span
    FROM rides
    LEFT JOIN riders ON riders.id = rides.rider_id
    WHERE distance IS NOT NULL
),
binned AS (
    SELECT
        student <> 0 AS rider_student,
        coalesce(sex, 'missing') AS rider_gender,
        least(50 * (distance - low) // greatest(span, 1), 49)::INT AS bin,
        low + bin * span / 50 AS bin_start,
        low + (bin + 1) * span / 50 AS bin_end
    FROM spanned
)
SELECT *, count(*) AS rides
FROM binned
GROUP BY ALL
