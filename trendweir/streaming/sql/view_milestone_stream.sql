WITH used AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY sent_at, message_id) AS turn
    FROM counted_messages
    WHERE topic = 'videos' AND video_id IS NOT NULL AND views IS NOT NULL
)
SELECT video_id, milestone, arg_min(sent_at, turn) AS reached_at, arg_min(views, turn) AS views
FROM (SELECT *, (10 ** unnest(range(3, 10)))::BIGINT AS milestone FROM used)
WHERE views >= milestone
GROUP BY video_id, milestone
HAVING min(turn) > 1
