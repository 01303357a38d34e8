WITH readings AS (
    SELECT video_id, fetched_at, max(views) AS views
    FROM counted_videos
    WHERE video_id IS NOT NULL AND views IS NOT NULL
    GROUP BY video_id, fetched_at
), compared AS (
    SELECT *, max(views) OVER (PARTITION BY video_id ORDER BY fetched_at) AS earlier_peak
    FROM readings
), peaks AS (
    SELECT video_id, views AS earlier_peak, min(fetched_at) AS peak_at FROM readings GROUP BY ALL
)
SELECT video_id, fetched_at, views, earlier_peak, peak_at, earlier_peak - views AS shortfall
FROM compared
JOIN peaks USING (video_id, earlier_peak)
WHERE views < earlier_peak
