WITH longest AS (
    SELECT id AS ride_id, distance AS ride_distance
    FROM rides
    WHERE distance IS NOT NULL
    ORDER BY distance DESC, id
    LIMIT 1
)
SELECT
    ride_id,
    ride_distance,
    try_cast(regexp_extract(step_id, '^\s*[+-]?\d+\s*$') AS INT) AS step,
    lat,
    lon
FROM longest
JOIN ride_routes USING (ride_id)
