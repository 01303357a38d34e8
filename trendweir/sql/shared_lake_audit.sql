SELECT feed, origin, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day,
    count(*) AS records, count(DISTINCT source_id) AS sources, count(DISTINCT video_id) AS videos,
    count(DISTINCT search_term) AS search_terms, count(*) AS messages, count(*) AS message_keys
FROM (
    SELECT feed, 'file' AS origin, landed_at, file_id AS source_id,
        CASE WHEN feed <> 'posts' THEN object ->> 'video_id' END AS video_id, NULL AS search_term
    FROM file_objects JOIN collector_files USING (file_id, feed)
    WHERE feed IN ('videos', 'trending', 'posts')
    UNION ALL
    SELECT 'videos', 'response', detail_items.fetched_at, response_id, video_id, search_term
    FROM detail_items JOIN hit_ids USING (run_id, video_id)
    UNION ALL
    SELECT 'trending', 'response', fetched_at, response_id, video_id, NULL FROM chart_items
    UNION ALL
    SELECT 'posts', 'response', fetched_at, response_id, NULL, search_term FROM post_items
)
GROUP BY ALL
