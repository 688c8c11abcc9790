WITH steps AS (
    SELECT
        drivers.stars / drivers.rides AS threshold,
        count(*) FILTER (star_rating > 4.5) AS high,
        count(*) FILTER (star_rating <= 4.5) AS other
    FROM rides AS ride
    JOIN drivers ON drivers.id = ride.driver_id
    WHERE cancelled = 0 AND star_rating IS NOT NULL AND stars IS NOT NULL AND drivers.rides > 0
    GROUP BY threshold
),
points AS (
    SELECT
        row_number() OVER downwards AS point,
        threshold,
        (sum(high) OVER downwards)::BIGINT AS true_positives,
        (sum(other) OVER downwards)::BIGINT AS false_positives,
        true_positives / nullif(sum(high) OVER (), 0) AS recall,
        false_positives / nullif(sum(other) OVER (), 0) AS false_positive_rate,
        true_positives / (true_positives + false_positives) AS precision
    FROM steps
    WINDOW downwards AS (ORDER BY threshold DESC)
),
strips AS (
    SELECT
        *,
        (false_positive_rate - lag(false_positive_rate, 1, 0) OVER along)
            * (recall + lag(recall, 1, 0) OVER along) / 2 AS area_roc,
        (recall - lag(recall, 1, 0) OVER along)
            * (precision + lag(precision, 1, precision) OVER along) / 2 AS area_pr
    FROM points
    WINDOW along AS (ORDER BY point)
)
SELECT * REPLACE (sum(area_roc) OVER () AS area_roc, sum(area_pr) OVER () AS area_pr)
FROM strips
