WITH counts AS (
    SELECT
        student <> 0 AS rider_student,
        sex AS rider_gender,
        coalesce(service, 'Car') AS service,
        count(*) AS rides
    FROM rides
    LEFT JOIN riders ON riders.id = rides.rider_id
    GROUP BY ALL
)
SELECT *, rides / sum(rides) OVER (PARTITION BY rider_student, rider_gender) AS share
FROM counts
