SELECT author,
    count(DISTINCT owned.video_id) AS videos,
    count(DISTINCT charted.video_id) AS trended_videos,
    trended_videos / videos AS trending_rate,
    count(DISTINCT chart_id) AS charts,
    min(charted.slot) AS best_slot
FROM (
    SELECT DISTINCT ON (video_id) video_id, author
    FROM videos_raw
    WHERE video_id IS NOT NULL AND author IS NOT NULL
    ORDER BY fetched_at DESC, batch_id DESC, slot DESC
) AS owned
LEFT JOIN trending_raw AS charted ON charted.video_id = owned.video_id
GROUP BY author
