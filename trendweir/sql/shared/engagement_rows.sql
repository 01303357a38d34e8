SELECT video_id, title, author, views::INT AS views, likes::INT AS likes,
    comments::INT AS comments, likes / nullif(views, 0) AS engagement_rate
FROM complete_messages
WHERE topic = 'videos' AND fits_32_bits
