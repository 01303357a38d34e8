SELECT message_id, video_id, title, author, views, likes, comments,
    likes / nullif(views, 0) AS engagement_rate, NOT fits_32_bits AS recovered
FROM complete_messages
WHERE topic = 'videos'
