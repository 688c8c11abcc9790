SELECT
    rider_id,
    count(*) AS rides,
    count(distance) AS distance_count,
    avg(distance) AS mean_distance,
    stddev_samp(distance) AS stddev_distance
FROM (SELECT rider_id, distance, unnest(range(100)) FROM rides)
GROUP BY rider_id
