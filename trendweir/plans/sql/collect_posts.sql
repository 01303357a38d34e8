SELECT response_id, slot,
    strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_at,
    text, likes, retweets
FROM post_items
