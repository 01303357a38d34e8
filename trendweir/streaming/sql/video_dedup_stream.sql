SELECT DISTINCT video_id, title, author, views, likes, comments
FROM counted_messages
WHERE topic = 'videos' AND COLUMNS('^(video_id|title|author|views|likes|comments)$') IS NOT NULL
