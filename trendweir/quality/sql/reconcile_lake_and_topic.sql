WITH lake AS (
    SELECT video_id, views, count(*) AS readings FROM trending_raw
    WHERE video_id IS NOT NULL AND views BETWEEN 0 AND 999999999999999
    GROUP BY ALL
), stream AS (
    SELECT video_id, views, count(*) AS readings FROM counted_messages
    WHERE topic = 'trending' AND video_id IS NOT NULL AND views IS NOT NULL
    GROUP BY ALL
)
SELECT video_id, views,
    coalesce(lake.readings, 0) AS lake_records,
    coalesce(stream.readings, 0) AS topic_messages,
    CASE WHEN topic_messages = 0 THEN 'lake_only' WHEN lake_records = 0 THEN 'topic_only'
        ELSE 'count_differs' END AS status
FROM lake
FULL JOIN stream USING (video_id, views)
WHERE lake_records <> topic_messages
