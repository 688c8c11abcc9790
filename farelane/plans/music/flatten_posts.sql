WITH parsed AS (
    SELECT CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line::JSON END AS post
    FROM posts
)
SELECT
    post IS NOT NULL AS is_valid,
    (post ->> '$.id')::BIGINT AS post_id,
    len(from_json(post -> '$.entities.urls', '["JSON"]'))::INT AS url_count,
    post ->> '$.entities.urls[0].url' AS first_url,
    (post ->> '$.user.follower_count')::BIGINT AS follower_count
FROM parsed
