SELECT
    id AS ride_id,
    row_number() OVER (ORDER BY driver_id DESC NULLS LAST, date_time NULLS FIRST, id) AS position,
    driver_id,
    date_time
FROM rides
