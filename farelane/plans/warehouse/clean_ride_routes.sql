SELECT * REPLACE (nullif(ride_id, '') AS ride_id, nullif(step_id, '') AS step_id)
FROM ride_routes
