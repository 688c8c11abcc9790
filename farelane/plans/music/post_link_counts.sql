WITH parsed AS (SELECT try_cast(line AS JSON) AS post FROM posts)
SELECT
    len(from_json(post -> '$.entities.urls', '["JSON"]'))::INT AS url_count,
    count(*) AS posts,
    count(*) / sum(count(*)) OVER () AS share
FROM parsed
WHERE json_type(post) = 'OBJECT'
GROUP BY url_count
