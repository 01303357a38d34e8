SELECT label AS category, count(*) AS videos, sum(views)::BIGINT AS total_views,
    sum(likes)::BIGINT AS total_likes, sum(comments)::BIGINT AS total_comments,
    quantile_disc(views, 0.5) AS median_views,
    total_likes / nullif(total_views, 0) AS engagement_rate
FROM (
    SELECT DISTINCT ON (video_id) *
    FROM labelled_records
    WHERE video_id IS NOT NULL AND category IS NOT NULL
        AND views >= 0 AND likes >= 0 AND comments >= 0
    ORDER BY fetched_at DESC, batch_id DESC, slot DESC
)
GROUP BY label
