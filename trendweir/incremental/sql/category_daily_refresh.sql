SELECT fetch_day, label AS category, count(*) AS entries, count(DISTINCT video_id) AS videos,
    count(DISTINCT chart_id) AS charts,
    count(*) / sum(count(*)) OVER (PARTITION BY fetch_day) AS entry_share
FROM (
    SELECT DISTINCT ON (batch_id, slot) *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day
    FROM labelled_records
    WHERE category IS NOT NULL
)
GROUP BY fetch_day, label
