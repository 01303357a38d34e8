SELECT week_start, label AS category,
    (row_number() OVER (PARTITION BY week_start, label ORDER BY views DESC, video_id))::INT
        AS video_rank,
    video_id, title, views
FROM (
    SELECT DISTINCT ON (week_start, video_id) *,
        date_trunc('week', fetched_at AT TIME ZONE 'UTC')::DATE AS week_start
    FROM labelled_records
    WHERE video_id IS NOT NULL AND category IS NOT NULL AND views IS NOT NULL
    ORDER BY fetched_at DESC, batch_id DESC, slot DESC
)
QUALIFY video_rank <= 10
