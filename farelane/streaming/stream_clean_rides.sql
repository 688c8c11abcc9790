SELECT * REPLACE (
    try_strptime(regexp_extract(date_time, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M')
        AS date_time,
    coalesce(service, 'Car') AS service,
    cancelled <> 0 AS cancelled
)
FROM rides
