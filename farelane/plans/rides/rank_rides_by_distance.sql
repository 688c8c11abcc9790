SELECT
    id AS ride_id,
    distance,
    row_number() OVER by_row AS position,
    rank() OVER by_value AS distance_rank,
    dense_rank() OVER by_value AS dense_distance_rank,
    percent_rank() OVER by_value AS relative_rank,
    cume_dist() OVER by_value AS cumulative_share,
    (ntile(2) OVER by_row)::INT AS half,
    lag(distance) OVER by_row AS previous_distance,
    lead(distance, 2) OVER by_row AS second_next_distance
FROM rides
WHERE distance IS NOT NULL
WINDOW by_row AS (ORDER BY distance DESC, id), by_value AS (ORDER BY distance DESC)
