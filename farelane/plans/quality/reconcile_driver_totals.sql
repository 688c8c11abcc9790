WITH recorded AS (
    SELECT
        driver_id AS id,
        count(*) FILTER (cancelled = 0) AS completed,
        sum(star_rating) FILTER (cancelled = 0) AS earned
    FROM rides
    WHERE driver_id IS NOT NULL
    GROUP BY driver_id
)
SELECT
    coalesce(drivers.id, recorded.id) AS driver_id,
    CASE
        WHEN recorded.id IS NULL THEN 'drivers_only'
        WHEN drivers.id IS NULL THEN 'rides_only'
        ELSE 'both'
    END AS presence,
    drivers.rides AS listed_rides,
    drivers.stars AS listed_stars,
    coalesce(completed, 0) AS counted_rides,
    coalesce(earned, 0)::BIGINT AS counted_stars,
    listed_rides - counted_rides AS ride_difference
FROM drivers
FULL JOIN recorded ON drivers.id = recorded.id
