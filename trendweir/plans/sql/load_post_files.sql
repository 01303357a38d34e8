SELECT created_at, text, max(likes) AS likes, max(retweets) AS retweets, count(*) AS copies
FROM (
    SELECT
        TRY_CAST(regexp_extract(
            object ->> 'created_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'
        ) AS TIMESTAMP) AT TIME ZONE 'UTC' AS created_at,
        object ->> 'text' AS text,
        TRY_CAST(regexp_extract(json_extract(object, 'likes'), '^-?\d+$') AS BIGINT) AS likes,
        TRY_CAST(regexp_extract(json_extract(object, 'retweets'), '^-?\d+$') AS BIGINT) AS retweets
    FROM file_objects
    WHERE feed = 'posts'
)
WHERE created_at IS NOT NULL AND text IS NOT NULL
GROUP BY created_at, text
