SELECT topic, field_name,
    CASE WHEN kind = 'varchar' THEN 'string'
        WHEN kind IN ('boolean', 'null', 'array', 'object') THEN kind
        ELSE 'number' END AS json_type,
    field_name IN ('video_id', 'title', 'views', 'likes', 'comments')
        OR (topic = 'videos' AND field_name = 'author')
        OR (topic = 'trending' AND field_name IN ('category', 'published_date')) AS declared,
    count(*) AS messages, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (
    SELECT topic, sent_at, unnest(json_keys(object)) AS field_name,
        lower(unnest(json_type(object, '$.*'))) AS kind
    FROM topic_objects
)
GROUP BY ALL
