SELECT
    student <> 0 AS rider_student,
    count(*) FILTER (coalesce(service, 'Car') = 'Car') AS car_rides,
    count(*) FILTER (service = 'Noir') AS noir_rides,
    count(*) FILTER (service = 'Grand') AS grand_rides,
    count(*) FILTER (service = 'Elite') AS elite_rides,
    avg(distance) FILTER (coalesce(service, 'Car') = 'Car') AS car_mean_distance,
    avg(distance) FILTER (service = 'Noir') AS noir_mean_distance,
    avg(distance) FILTER (service = 'Grand') AS grand_mean_distance,
    avg(distance) FILTER (service = 'Elite') AS elite_mean_distance
FROM rides
LEFT JOIN riders ON riders.id = rides.rider_id
GROUP BY rider_student
