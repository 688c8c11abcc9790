SELECT
    id AS ride_id,
    [
        coalesce(origin_lat / nullif(stddev_samp(origin_lat) OVER (), 0), 0),
        coalesce(origin_lon / nullif(stddev_samp(origin_lon) OVER (), 0), 0),
        coalesce(dest_lat / nullif(stddev_samp(dest_lat) OVER (), 0), 0),
        coalesce(dest_lon / nullif(stddev_samp(dest_lon) OVER (), 0), 0)
    ] AS scaled
FROM rides
WHERE cancelled = 0 AND origin_lat + origin_lon + dest_lat + dest_lon IS NOT NULL
