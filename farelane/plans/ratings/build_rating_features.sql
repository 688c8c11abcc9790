WITH usable AS (
    SELECT ride.id, star_rating, vehicle_year, vehicle_color
    FROM rides AS ride
    JOIN drivers ON drivers.id = ride.driver_id
    WHERE cancelled = 0
        AND star_rating IS NOT NULL AND vehicle_year IS NOT NULL AND vehicle_color IS NOT NULL
),
colors AS (
    SELECT
        vehicle_color,
        row_number() OVER (ORDER BY count(*) DESC, vehicle_color)::INT - 1 AS color_index,
        count(*) OVER () - 1 AS slots
    FROM usable
    GROUP BY vehicle_color
),
written AS (SELECT DISTINCT ride_id FROM ride_reviews WHERE review IS NOT NULL)
SELECT
    id AS ride_id,
    star_rating::DOUBLE AS star_rating,
    (star_rating > 4.5)::DOUBLE AS high_rating,
    (written.ride_id IS NOT NULL)::INT AS reviewed,
    vehicle_year,
    vehicle_color,
    color_index,
    [(slot = color_index)::DOUBLE FOR slot IN range(slots)] AS color_encoded,
    [reviewed, vehicle_year]::DOUBLE[] || color_encoded AS features
FROM usable
JOIN colors USING (vehicle_color)
LEFT JOIN written ON written.ride_id = usable.id
