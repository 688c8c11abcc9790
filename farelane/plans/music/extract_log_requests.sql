SELECT regexp_extract(line, '^.*"(GET[^"]*)"', 1) AS request
FROM access_logs
