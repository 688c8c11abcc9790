SELECT
    star_rating,
    count(*) FILTER (cancelled = 0) AS cancelled_false,
    count(*) FILTER (cancelled <> 0) AS cancelled_true,
    count(*) FILTER (cancelled IS NULL) AS cancelled_null
FROM rides
GROUP BY star_rating
