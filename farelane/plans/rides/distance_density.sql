WITH measured AS (
    SELECT student <> 0 AS rider_student, distance::DOUBLE AS distance
    FROM rides
    LEFT JOIN riders ON riders.id = rides.rider_id
    WHERE distance IS NOT NULL
),
curves AS (
    SELECT
        grouping(rider_student) = 1 AS is_total,
        rider_student,
        list(distance) AS distances,
        count(*) AS rides,
        stddev_samp(distance) * pow(count(*), -0.2) AS bandwidth,
        min(distance) - 3 * bandwidth AS first_at,
        max(distance) + 3 * bandwidth AS last_at
    FROM measured
    GROUP BY ROLLUP (rider_student)
    HAVING min(distance) < max(distance)
),
points AS (
    SELECT *, first_at + point * ((last_at - first_at) / 99) AS at_distance
    FROM (SELECT *, unnest(range(100))::INT AS point FROM curves)
),
estimates AS (
    SELECT
        *,
        list_avg([exp(-pow((at_distance - d) / bandwidth, 2) / 2) FOR d IN distances])
            / bandwidth / sqrt(2 * pi()) AS estimate
    FROM points
)
SELECT
    is_total, rider_student, point, at_distance,
    if(estimate < 1e-15, 0, estimate) AS density,
    rides, bandwidth
FROM estimates
