SELECT * REPLACE (strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_at)
FROM post_items
