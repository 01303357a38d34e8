WITH readings AS (
    SELECT DISTINCT ON (video_id, fetch_day) video_id, fetch_day, views
    FROM counted_videos
    WHERE video_id IS NOT NULL AND views IS NOT NULL
    ORDER BY fetched_at DESC, batch_id DESC, slot DESC
), calendar AS (
    SELECT video_id,
        unnest(generate_series(min(fetch_day), max(fetch_day), INTERVAL 1 DAY))::DATE AS fetch_day
    FROM readings
    GROUP BY video_id
)
SELECT video_id, calendar.fetch_day, calendar.fetch_day = readings.fetch_day AS observed, views,
    views - lag(views) OVER (PARTITION BY video_id ORDER BY calendar.fetch_day) AS view_gain
FROM calendar
ASOF JOIN readings USING (video_id, fetch_day)
