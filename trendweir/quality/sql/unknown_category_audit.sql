SELECT category AS category_id, count(*) AS records, count(DISTINCT video_id) AS videos,
    count(DISTINCT video_id) FILTER (
        video_id IN (SELECT video_id FROM labelled_records WHERE label IS NOT NULL)
    ) AS recoverable_videos,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM labelled_records
WHERE category IS NOT NULL AND label IS NULL
GROUP BY category
