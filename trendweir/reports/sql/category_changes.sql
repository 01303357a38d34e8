SELECT from_category, label AS to_category, count(*) AS moves, count(DISTINCT video_id) AS videos,
    max(fetched_at) AS last_moved_at
FROM (
    SELECT *, lag(label) OVER (PARTITION BY video_id ORDER BY fetched_at) AS from_category
    FROM (
        SELECT DISTINCT ON (video_id, fetched_at) video_id, fetched_at, label
        FROM labelled_records
        WHERE video_id IS NOT NULL AND label IS NOT NULL
        ORDER BY batch_id DESC, slot DESC
    )
)
WHERE from_category <> label
GROUP BY from_category, label
