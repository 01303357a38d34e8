SELECT response_id, run_id, fetched_at, slot::INT AS slot, item.id AS video_id,
    item.snippet.title AS title, item.snippet.channelTitle AS author,
    coalesce(item.statistics.viewCount, 'N/A') AS views,
    coalesce(item.statistics.likeCount, 'N/A') AS likes,
    coalesce(item.statistics.commentCount, 'N/A') AS comments
FROM (SELECT *, generate_subscripts(items, 1) AS slot, unnest(items) AS item FROM video_responses)
WHERE item IS NOT NULL
