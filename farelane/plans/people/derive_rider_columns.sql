SELECT
    id AS rider_id,
    (2018 - year(birth_date) - (strftime(birth_date, '%m-%d') > '07-01')::INT)::INT AS age,
    upper(trim(sex, ' ')) AS gender,
    student = 1 AS is_student,
    left(home_block, 12) AS block_prefix,
    regexp_extract(home_block, '^\d{12}') AS block_group
FROM riders
