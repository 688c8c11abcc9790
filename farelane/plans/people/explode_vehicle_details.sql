SELECT id AS driver_id, 0 AS position, 'make' AS attribute, vehicle_make AS attribute_value
FROM drivers
UNION ALL
SELECT id, 1, 'model', vehicle_model
FROM drivers
