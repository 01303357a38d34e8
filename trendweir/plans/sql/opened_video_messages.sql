SELECT message_id, video_id, title, author, views, likes, comments
FROM topic_fields
WHERE topic = 'videos'
