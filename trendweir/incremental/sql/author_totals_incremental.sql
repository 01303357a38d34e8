SELECT author, count(*) AS videos, sum(views)::BIGINT AS total_views, avg(likes) AS avg_likes,
    sum(comments)::BIGINT AS total_comments
FROM (
    SELECT DISTINCT ON (video_id) *
    FROM counted_videos
    WHERE video_id IS NOT NULL AND author IS NOT NULL
    ORDER BY fetched_at DESC, batch_id DESC, slot DESC
)
GROUP BY author
