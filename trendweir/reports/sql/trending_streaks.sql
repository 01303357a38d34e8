SELECT chart_id, video_id, min(fetched_at) AS entered_at, max(fetched_at) AS last_seen_at,
    count(*) AS polls, min(slot) AS best_slot, bool_or(poll = last_poll) AS still_listed
FROM (
    SELECT *, poll - row_number() OVER (PARTITION BY chart_id, video_id ORDER BY poll) AS streak
    FROM chart_positions
)
GROUP BY chart_id, video_id, streak
