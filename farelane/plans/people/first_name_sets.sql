WITH of_drivers AS (SELECT first_name FROM drivers), of_riders AS (SELECT first_name FROM riders)
SELECT 'union_all' AS operation, first_name, count(*) AS occurrences
FROM (FROM of_drivers UNION ALL FROM of_riders)
GROUP BY first_name
UNION ALL SELECT 'union_distinct', first_name, 1 FROM (FROM of_drivers UNION FROM of_riders)
UNION ALL SELECT 'intersect', first_name, 1 FROM (FROM of_drivers INTERSECT FROM of_riders)
UNION ALL SELECT 'drivers_only', first_name, 1 FROM (FROM of_drivers EXCEPT FROM of_riders)
