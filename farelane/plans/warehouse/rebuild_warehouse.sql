WITH sizes (dataset, row_count, column_count, layers) AS (
    SELECT 'drivers', count(*), 20, ['clean', 'catalog'] FROM drivers
    UNION ALL SELECT 'riders', count(*), 13, ['clean', 'catalog'] FROM riders
    UNION ALL SELECT 'rides', count(*), 14, ['clean', 'catalog'] FROM rides
    UNION ALL SELECT 'ride_reviews', count(*), 2, ['clean', 'catalog'] FROM ride_reviews
    UNION ALL SELECT 'ride_routes', count(*), 6, ['clean'] FROM ride_routes
    UNION ALL SELECT 'weather', count(*), 24, ['clean'] FROM weather
    UNION ALL SELECT 'demographics', count(*), 3, ['clean'] FROM demographics
    UNION ALL SELECT 'joined', count(*), 46, ['joined', 'catalog']
        FROM rides LEFT JOIN ride_reviews ON ride_id = id
    UNION ALL SELECT 'joined_all', count(*), 70, ['joined']
        FROM rides LEFT JOIN ride_reviews ON ride_id = id
)
SELECT unnest(layers) AS layer, dataset, row_count, column_count
FROM sizes
