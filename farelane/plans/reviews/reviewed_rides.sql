SELECT
    ride_id, review, id IS NOT NULL AS ride_found, driver_id, rider_id,
    CASE WHEN ride_found THEN coalesce(service, 'Car') END AS service,
    distance, star_rating
FROM ride_reviews
LEFT JOIN rides ON id = ride_id
