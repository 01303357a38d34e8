WITH authors AS (
    SELECT author, count(*) AS videos, sum(views)::BIGINT AS total_views
    FROM (
        SELECT DISTINCT ON (video_id) *
        FROM counted_videos
        WHERE video_id IS NOT NULL AND author IS NOT NULL AND views IS NOT NULL
        ORDER BY fetched_at DESC, batch_id DESC, slot DESC
    )
    GROUP BY author
)
SELECT *,
    rank() OVER (ORDER BY total_views DESC) AS view_rank,
    total_views / nullif(sum(total_views) OVER (), 0) AS view_share,
    sum(total_views) OVER (ORDER BY total_views DESC) / nullif(sum(total_views) OVER (), 0)
        AS cumulative_share
FROM authors
