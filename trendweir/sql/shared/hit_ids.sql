SELECT run_id, fetched_at, search_term, min(slot)::INT AS first_slot, item.id.videoId AS video_id
FROM (SELECT *, generate_subscripts(items, 1) AS slot, unnest(items) AS item FROM search_responses)
WHERE video_id IS NOT NULL
GROUP BY ALL
