SELECT
    unnest(['tsv', 'tsv_bzip2', 'json', 'parquet', 'orc', 'table']) AS form,
    nullif(id, '') AS id, birth_date, start_date AS join_date,
    nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
    nullif(sex, '') AS gender, nullif(ethnicity, '') AS ethnicity, student,
    nullif(home_block, '') AS home_block,
    home_lat::DOUBLE AS home_lat, home_lon::DOUBLE AS home_lon,
    work_lat::DOUBLE AS work_lat, work_lon::DOUBLE AS work_lon
FROM riders
