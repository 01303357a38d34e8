SELECT author, count(*) AS messages, sum(views)::BIGINT AS total_views, avg(likes) AS avg_likes,
    sum(comments)::BIGINT AS total_comments, max(sent_at) AS last_sent_at
FROM counted_messages
SEMI JOIN (
    SELECT * FROM topic_fields
    WHERE topic = 'videos' AND COLUMNS('^(title|author|views|likes|comments)$') IS NOT NULL
) USING (topic, message_id)
GROUP BY author
