WITH sightings AS (
    SELECT DISTINCT author, video_id, fetch_day,
        min(fetch_day) OVER (PARTITION BY author, video_id) AS first_day
    FROM counted_videos
    WHERE author IS NOT NULL AND video_id IS NOT NULL
)
SELECT today.author, today.fetch_day,
    count(*) FILTER (seen.fetch_day = today.fetch_day) AS videos_today,
    count(DISTINCT seen.video_id) AS videos_7d,
    count(*) FILTER (seen.first_day = today.fetch_day) AS new_videos
FROM (SELECT DISTINCT author, fetch_day FROM sightings) AS today
JOIN sightings AS seen
    ON seen.author = today.author AND seen.fetch_day BETWEEN today.fetch_day - 6 AND today.fetch_day
GROUP BY today.author, today.fetch_day
