SELECT label AS category, count(*) AS videos, count(*) FILTER (wait <= 24) AS within_day,
    avg(wait) AS mean_hours,
    list_sort(list(wait))[(count(*) + 1) // 2] AS median_hours,
    list_sort(list(wait))[(9 * count(*) + 9) // 10] AS p90_hours
FROM (
    SELECT DISTINCT ON (video_id) label,
        (epoch_us(fetched_at) - epoch_us(published_at)) / 3600000000 AS wait
    FROM labelled_records
    WHERE video_id IS NOT NULL AND category IS NOT NULL AND wait >= 0
    ORDER BY fetched_at, batch_id, slot
)
GROUP BY label
