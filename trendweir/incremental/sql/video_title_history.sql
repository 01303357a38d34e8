WITH titles AS (
    SELECT DISTINCT ON (video_id, fetched_at) video_id, fetched_at, title
    FROM videos_raw
    WHERE video_id IS NOT NULL AND title IS NOT NULL
    ORDER BY batch_id DESC, slot DESC
), changes AS (
    SELECT * FROM titles
    QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY video_id ORDER BY fetched_at)
)
SELECT video_id, (row_number() OVER history)::INT AS version_no, title, fetched_at AS valid_from,
    lead(fetched_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY video_id ORDER BY fetched_at)
