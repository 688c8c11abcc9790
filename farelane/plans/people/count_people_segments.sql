WITH people AS (
    SELECT 'drivers' AS population, id, sex, ethnicity, student FROM drivers
    UNION ALL
    SELECT 'riders', id, sex, ethnicity, student FROM riders
),
outcomes AS (
    SELECT population, id, unnest(map_entries(MAP {
        'student': student = 1,
        'female': sex = 'female',
        'not_male': sex <> 'male',
        'male_and_student': sex = 'male' AND student = 1,
        'male_or_student': sex = 'male' OR student = 1,
        'female_not_white': sex = 'female' AND ethnicity <> 'White',
        'female_not_known_white': sex = 'female' AND (ethnicity <> 'White' OR ethnicity IS NULL)
    })) AS outcome
    FROM (VALUES ('drivers'), ('riders')) AS populations (population)
    LEFT JOIN people USING (population)
)
SELECT
    population,
    outcome.key AS segment,
    count(id) FILTER (outcome.value) AS true_count,
    count(id) FILTER (NOT outcome.value) AS false_count,
    count(id) FILTER (outcome.value IS NULL) AS unknown_count
FROM outcomes
GROUP BY ALL
