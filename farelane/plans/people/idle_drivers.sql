SELECT id AS driver_id, start_date, first_name, last_name
FROM drivers
WHERE NOT EXISTS (SELECT 1 FROM rides AS ride WHERE ride.driver_id = drivers.id)
