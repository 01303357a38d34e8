WITH marked AS (
    SELECT *,
        epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY video_id ORDER BY sent_at)
            > 86400000000 AS is_break
    FROM counted_messages
    WHERE topic = 'trending' AND video_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY video_id ORDER BY sent_at) AS spell
    FROM marked
)
SELECT video_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS messages,
    max(views) AS peak_views
FROM numbered
GROUP BY video_id, spell
