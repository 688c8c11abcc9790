SELECT
    nullif(id, '') AS id, birth_date, start_date,
    nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
    nullif(sex, '') AS gender, nullif(ethnicity, '') AS ethnicity, student <> 0 AS student,
    nullif(home_block, '') AS home_block, home_lat, home_lon,
    nullif(vehicle_make, '') AS vehicle_make, nullif(vehicle_model, '') AS vehicle_model,
    vehicle_year, nullif(vehicle_color, '') AS vehicle_color,
    vehicle_grand <> 0 AS vehicle_grand,
    vehicle_noir <> 0 AS vehicle_noir,
    vehicle_elite <> 0 AS vehicle_elite,
    rides, stars
FROM drivers
