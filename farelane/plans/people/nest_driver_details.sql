SELECT
    id AS driver_id,
    [vehicle_make, vehicle_model] AS vehicle_array,
    [home_lat, home_lon] AS home_array,
    2 AS vehicle_size,
    list_sort(vehicle_array, 'ASC', 'NULLS FIRST') AS vehicle_sorted,
    vehicle_make = 'Norvik' OR vehicle_model = 'Norvik' AS has_norvik,
    vehicle_make,
    vehicle_model,
    {'first': first_name, 'last': last_name} AS name_record,
    '{' || concat_ws(',', '"first":' || to_json(first_name), '"last":' || to_json(last_name)) || '}'
        AS name_json
FROM drivers
