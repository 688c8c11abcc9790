SELECT
    service,
    count(*) AS rides,
    count(distance) AS distance_count,
    median(distance::DOUBLE) AS median_distance
FROM rides
GROUP BY service
