WITH compared AS (
    SELECT chart_id, poll, video_id, slot, previous_slot,
        min(poll) OVER (PARTITION BY chart_id, video_id) AS debut
    FROM chart_positions
    FULL JOIN (
        SELECT chart_id, poll + 1 AS poll, video_id, slot AS previous_slot FROM chart_positions
    ) USING (chart_id, poll, video_id)
)
SELECT chart_id, fetched_at, video_id, slot, previous_slot,
    CASE WHEN slot IS NULL THEN 'out'
        WHEN slot < previous_slot THEN 'up'
        WHEN slot > previous_slot THEN 'down'
        WHEN slot = previous_slot THEN 'same'
        WHEN debut < poll THEN 'back'
        ELSE 'new' END AS movement
FROM compared
JOIN chart_polls USING (chart_id, poll)
WHERE poll > 1
