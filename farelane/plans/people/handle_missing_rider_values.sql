WITH filled AS (
    SELECT id, coalesce(sex, 'OTHER/UNKNOWN') AS sex, coalesce(ethnicity, 'MISSING') AS ethnicity
    FROM riders
)
SELECT 'drop_any' AS policy, id AS rider_id, sex, ethnicity
FROM riders
WHERE sex IS NOT NULL AND ethnicity IS NOT NULL
UNION ALL
SELECT 'drop_all', id, sex, ethnicity FROM riders WHERE sex IS NOT NULL OR ethnicity IS NOT NULL
UNION ALL
SELECT 'fill_one', id, coalesce(sex, 'OTHER/UNKNOWN'), coalesce(ethnicity, 'OTHER/UNKNOWN')
FROM riders
UNION ALL
SELECT 'fill_each', * FROM filled
UNION ALL
SELECT
    'replace_one',
    id,
    if(sex IN ('OTHER/UNKNOWN', 'MISSING'), 'NA', sex),
    if(ethnicity IN ('OTHER/UNKNOWN', 'MISSING'), 'NA', ethnicity)
FROM filled
UNION ALL
SELECT
    'replace_each',
    id,
    CASE sex WHEN 'OTHER/UNKNOWN' THEN 'NA' WHEN 'MISSING' THEN 'NO RESPONSE' ELSE sex END,
    CASE ethnicity
        WHEN 'OTHER/UNKNOWN' THEN 'NA' WHEN 'MISSING' THEN 'NO RESPONSE' ELSE ethnicity
    END
FROM filled
