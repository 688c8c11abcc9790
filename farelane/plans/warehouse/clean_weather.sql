SELECT * REPLACE (
    nullif(station_id, '') AS station_id,
    CASE
        WHEN precipitationin = 'T' THEN 0.00
        WHEN regexp_full_match(trim(precipitationin), '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(trim(precipitationin) AS DECIMAL(4, 2))
    END AS precipitationin,
    nullif(events, '') AS events
)
FROM weather
