SELECT (10 ** (length(views::VARCHAR) - 1))::BIGINT AS views_from,
    count(*) AS videos,
    avg(likes / views) AS mean_rate,
    sum(likes) / sum(views) AS pooled_rate,
    list_sort(list(likes / views))[(count(*) + 1) // 2] AS median_rate,
    list_sort(list(likes / views))[(9 * count(*) + 9) // 10] AS p90_rate
FROM (
    SELECT DISTINCT ON (video_id) *
    FROM counted_videos
    WHERE video_id IS NOT NULL AND likes IS NOT NULL AND views > 0
    ORDER BY fetched_at DESC, batch_id DESC, slot DESC
)
GROUP BY views_from
