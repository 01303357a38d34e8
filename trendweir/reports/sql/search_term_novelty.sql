SELECT search_term, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day,
    count(DISTINCT video_id) AS videos, count(*) FILTER (turn = 1) AS new_videos,
    new_videos / videos AS new_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at, run_id) AS turn
    FROM hit_ids
)
GROUP BY search_term, fetch_day
