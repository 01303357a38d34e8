SELECT feed, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day, count(*) AS batches,
    list_sort(list(delay))[(count(*) + 1) // 2] AS median_seconds,
    list_sort(list(delay))[(19 * count(*) + 19) // 20] AS p95_seconds,
    max(delay) AS max_seconds
FROM (
    SELECT *, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000 AS delay
    FROM (
        SELECT 'videos' AS feed, batch_id, fetched_at, landed_at FROM videos_raw
        UNION
        SELECT 'trending', batch_id, fetched_at, landed_at FROM trending_raw
    )
)
GROUP BY feed, fetch_day
