WITH usable AS (
    SELECT ride.id, star_rating, vehicle_year, vehicle_color
    FROM rides AS ride
    JOIN drivers ON drivers.id = ride.driver_id
    WHERE vehicle_year IS NOT NULL AND vehicle_color IS NOT NULL
),
colors AS (
    SELECT
        vehicle_color,
        row_number() OVER (ORDER BY count(*) DESC, vehicle_color) - 1 AS color_index,
        count(*) OVER () - 1 AS slots
    FROM usable
    GROUP BY vehicle_color
)
SELECT
    id AS ride_id,
    star_rating::DOUBLE AS label,
    [vehicle_year::DOUBLE] || [(slot = color_index)::DOUBLE FOR slot IN range(slots)] AS features
FROM usable
JOIN colors USING (vehicle_color)
