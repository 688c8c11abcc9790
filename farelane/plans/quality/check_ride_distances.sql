SELECT
    id AS ride_id,
    distance,
    2 * 6372800 * asin(sqrt(
        sin(radians(dest_lat::DOUBLE - origin_lat::DOUBLE) / 2) ^ 2
        + cos(radians(origin_lat)) * cos(radians(dest_lat))
        * sin(radians(dest_lon::DOUBLE - origin_lon::DOUBLE) / 2) ^ 2
    )) AS great_circle_m,
    great_circle_m > distance AS is_too_short
FROM rides
