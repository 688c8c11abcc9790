WITH fields AS (
    SELECT regexp_extract(
        line, '^.*artist=(.*)&playcount=(.*) HTTP.*USER=(.*)"', ['artist', 'playcount', 'listener']
    ) AS field
    FROM access_logs
    WHERE contains(line, '/listen?')
),
numbers AS (
    SELECT
        try_cast(regexp_extract(field.listener, '^\s*[+-]?\d+\s*$') AS INT) AS user_id,
        try_cast(regexp_extract(field.artist, '^\s*[+-]?\d+\s*$') AS INT) AS artist_id,
        try_cast(regexp_extract(field.playcount, '^\s*[+-]?\d+\s*$') AS INT) AS sent
    FROM fields
)
SELECT user_id, artist_id, if(sent >= 0, sent, try_cast('0b' || -sent::BIGINT AS INT)) AS playcount
FROM numbers
