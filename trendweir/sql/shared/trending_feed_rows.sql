SELECT video_id, title, label AS category, views::INT AS views, likes::INT AS likes,
    comments::INT AS comments, published_date
FROM complete_messages
LEFT JOIN category_labels USING (category)
WHERE topic = 'trending' AND fits_32_bits
