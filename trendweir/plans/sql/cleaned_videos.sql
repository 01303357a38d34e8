SELECT title, author, views, likes, comments
FROM videos_raw
WHERE COLUMNS('^(title|author|views|likes|comments)$') IS NOT NULL
