WITH rated AS (
    SELECT
        star_rating,
        EXISTS (SELECT 1 FROM ride_reviews WHERE ride_id = ride.id AND review IS NOT NULL)::VARCHAR
            AS reviewed,
        coalesce(service, 'Car') AS service,
        vehicle_year::VARCHAR AS vehicle_year,
        vehicle_color,
        (vehicle_noir <> 0)::VARCHAR AS vehicle_noir,
        (vehicle_elite <> 0)::VARCHAR AS vehicle_elite
    FROM rides AS ride
    LEFT JOIN drivers ON drivers.id = ride.driver_id
    WHERE cancelled = 0 AND star_rating IS NOT NULL
)
SELECT
    feature,
    feature_value,
    count(*) AS rides,
    avg((star_rating > 4.5)::INT) AS high_share,
    avg(star_rating) AS mean_rating,
    stddev_samp(star_rating) / sqrt(count(*)) AS std_error
FROM rated UNPIVOT INCLUDE NULLS (
    feature_value FOR feature
    IN (reviewed, service, vehicle_year, vehicle_color, vehicle_noir, vehicle_elite)
)
GROUP BY feature, feature_value
