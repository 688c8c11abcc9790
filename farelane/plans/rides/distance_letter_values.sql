SELECT
    student <> 0 AS rider_student,
    count(*) AS rides,
    avg(distance) AS mean_distance,
    stddev_samp(distance) / sqrt(count(*)) AS std_error,
    quantile_cont(distance::DOUBLE, 0.0625) AS lower_sixteenth,
    quantile_cont(distance::DOUBLE, 0.125) AS lower_eighth,
    quantile_cont(distance::DOUBLE, 0.25) AS lower_fourth,
    quantile_cont(distance::DOUBLE, 0.5) AS median,
    quantile_cont(distance::DOUBLE, 0.75) AS upper_fourth,
    quantile_cont(distance::DOUBLE, 0.875) AS upper_eighth,
    quantile_cont(distance::DOUBLE, 0.9375) AS upper_sixteenth
FROM rides
LEFT JOIN riders ON riders.id = rides.rider_id
WHERE distance IS NOT NULL
GROUP BY rider_student
