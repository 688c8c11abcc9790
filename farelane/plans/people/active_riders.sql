SELECT id AS rider_id, start_date, student, home_block
FROM riders
WHERE EXISTS (SELECT 1 FROM rides WHERE rides.rider_id = riders.id)
