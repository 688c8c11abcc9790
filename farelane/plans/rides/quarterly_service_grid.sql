WITH timed AS (
    SELECT
        try_strptime(regexp_extract(date_time, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M')
            AS ride_time,
        year(ride_time)::INT AS year,
        'Q' || quarter(ride_time) AS quarter,
        coalesce(service, 'Car') AS service
    FROM rides
),
years AS (SELECT unnest([2016, 2017, 2018]) AS year),
quarters AS (SELECT *, unnest(['Q1', 'Q2', 'Q3', 'Q4']) AS quarter FROM years),
grid AS (SELECT *, unnest(['Car', 'Noir', 'Grand', 'Elite']) AS service FROM quarters)
SELECT year, quarter, year || quarter AS yyyyqq, service, count(ride_time) AS rides
FROM grid
LEFT JOIN timed USING (year, quarter, service)
GROUP BY year, quarter, service
