WITH used AS (
    SELECT *, row_number() OVER (ORDER BY sent_at, topic = 'trending', message_id) AS turn
    FROM counted_messages
    WHERE video_id IS NOT NULL AND views IS NOT NULL
)
SELECT video_id,
    last(title ORDER BY turn) AS title,
    last(author ORDER BY turn) FILTER (topic = 'videos') AS author,
    last(category ORDER BY turn) FILTER (topic = 'trending') AS category_id,
    last(views ORDER BY turn) AS views,
    last(likes ORDER BY turn) AS likes,
    last(comments ORDER BY turn) AS comments,
    max(sent_at) AS updated_at,
    last(topic ORDER BY turn) AS topic,
    count(*) AS messages
FROM used
GROUP BY video_id
