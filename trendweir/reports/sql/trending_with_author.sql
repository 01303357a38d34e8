SELECT batch_id, slot, charted.video_id, fetched_at, author, author_seen_at
FROM (SELECT DISTINCT batch_id, slot, video_id, fetched_at FROM trending_raw) AS charted
ASOF LEFT JOIN (
    SELECT DISTINCT ON (video_id, fetched_at) video_id, author, fetched_at AS author_seen_at
    FROM videos_raw
    WHERE author IS NOT NULL
    ORDER BY batch_id DESC, slot DESC
) AS searched ON searched.video_id = charted.video_id AND author_seen_at <= fetched_at
