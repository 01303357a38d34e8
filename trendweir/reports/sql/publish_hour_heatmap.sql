SELECT (cell // 24 + 1)::INT AS publish_weekday, (cell % 24)::INT AS publish_hour,
    count(views) AS videos, coalesce(sum(views), 0)::BIGINT AS total_views, avg(views) AS avg_views
FROM range(168) AS week (cell)
LEFT JOIN (
    SELECT DISTINCT ON (video_id) views,
        (isodow(published_at) - 1) * 24 + hour(published_at) AS cell
    FROM labelled_records
    WHERE video_id IS NOT NULL AND published_at IS NOT NULL AND views >= 0
    ORDER BY fetched_at DESC, batch_id DESC, slot DESC
) USING (cell)
GROUP BY cell
