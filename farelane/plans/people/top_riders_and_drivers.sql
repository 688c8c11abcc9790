WITH totals (board, person_id, total) AS (
    SELECT 'riders', rider_id, count(*) FROM rides WHERE cancelled = 0 GROUP BY rider_id
    UNION ALL
    SELECT 'drivers', driver_id, sum(distance)::BIGINT FROM rides GROUP BY driver_id
)
SELECT
    board,
    row_number() OVER (PARTITION BY board ORDER BY total DESC, person_id)::INT AS rank,
    person_id,
    total
FROM totals
WHERE person_id IS NOT NULL AND total IS NOT NULL
QUALIFY rank <= 10
