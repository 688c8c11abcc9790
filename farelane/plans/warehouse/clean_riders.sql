SELECT
    nullif(id, '') AS id, birth_date, start_date,
    nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
    nullif(sex, '') AS gender, nullif(ethnicity, '') AS ethnicity, student <> 0 AS student,
    nullif(home_block, '') AS home_block, home_lat, home_lon, work_lat, work_lon
FROM riders
