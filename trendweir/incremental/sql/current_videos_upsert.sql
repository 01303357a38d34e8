SELECT video_id,
    arg_max(COLUMNS('^(title|author|views|likes|comments)$'), turn) AS "\1",
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at
FROM (
    SELECT *, row_number() OVER (ORDER BY fetched_at, batch_id, slot) AS turn FROM counted_videos
)
WHERE video_id IS NOT NULL
GROUP BY video_id
