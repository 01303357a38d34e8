SELECT video_id, count(*) AS posts, sum(likes)::BIGINT AS total_likes,
    min(created_at) AS first_post_at, first_trending_at,
    sum((created_at < first_trending_at)::INT)::BIGINT AS posts_before_trending
FROM (
    SELECT *,
        unnest(list_distinct(
            regexp_extract_all(text, 'https://video\.example/v/([A-Za-z0-9_-]+)', 1)
        )) AS video_id
    FROM unique_posts
)
LEFT JOIN (
    SELECT video_id, min(fetched_at) AS first_trending_at FROM trending_raw GROUP BY video_id
) USING (video_id)
GROUP BY video_id, first_trending_at
