SELECT
    id AS driver_id,
    concat_ws(' ', first_name, last_name) AS full_name,
    rides,
    stars,
    round(100 * stars::DOUBLE / nullif(rides, 0)) / 100 AS average_stars
FROM drivers
