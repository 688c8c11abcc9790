SELECT
    ride.id AS ride_id, rider_id, driver_id,
    try_strptime(regexp_extract(date_time, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M')
        AS date_time,
    utc_offset, coalesce(service, 'Car') AS service, origin_lat, origin_lon, dest_lat, dest_lon,
    distance, duration, cancelled <> 0 AS cancelled, star_rating,
    d.birth_date AS driver_birth_date, d.start_date AS driver_start_date,
    d.first_name AS driver_first_name, d.last_name AS driver_last_name,
    d.sex AS driver_gender, d.ethnicity AS driver_ethnicity, d.student <> 0 AS driver_student,
    d.home_block AS driver_home_block, d.home_lat AS driver_home_lat, d.home_lon AS driver_home_lon,
    vehicle_make, vehicle_model, vehicle_year, vehicle_color, vehicle_grand <> 0 AS vehicle_grand,
    vehicle_noir <> 0 AS vehicle_noir, vehicle_elite <> 0 AS vehicle_elite,
    d.rides AS driver_rides, d.stars AS driver_stars,
    r.birth_date AS rider_birth_date, r.start_date AS rider_start_date,
    r.first_name AS rider_first_name, r.last_name AS rider_last_name,
    r.sex AS rider_gender, r.ethnicity AS rider_ethnicity, r.student <> 0 AS rider_student,
    r.home_block AS rider_home_block, r.home_lat AS rider_home_lat, r.home_lon AS rider_home_lon,
    r.work_lat AS rider_work_lat, r.work_lon AS rider_work_lon,
    review
FROM rides AS ride
LEFT JOIN drivers AS d ON d.id = ride.driver_id
LEFT JOIN riders AS r ON r.id = ride.rider_id
LEFT JOIN ride_reviews ON ride_reviews.ride_id = ride.id
