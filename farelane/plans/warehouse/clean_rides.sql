SELECT * REPLACE (
    nullif(id, '') AS id,
    nullif(driver_id, '') AS driver_id,
    nullif(rider_id, '') AS rider_id,
    try_strptime(regexp_extract(date_time, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M')
        AS date_time,
    coalesce(nullif(service, ''), 'Car') AS service,
    cancelled <> 0 AS cancelled
)
FROM rides
