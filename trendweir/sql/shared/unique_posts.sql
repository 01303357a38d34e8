SELECT created_at, text, coalesce(max(likes), 0) AS likes
FROM post_items
WHERE created_at IS NOT NULL AND text IS NOT NULL
GROUP BY ALL
