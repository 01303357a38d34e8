SELECT chart_id, fetched_at, poll, last_poll, video_id, min(slot) AS slot
FROM trending_raw
JOIN chart_polls USING (chart_id, fetched_at)
WHERE video_id IS NOT NULL
GROUP BY ALL
