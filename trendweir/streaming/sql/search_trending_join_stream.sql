WITH used AS (
    SELECT * FROM counted_messages WHERE video_id IS NOT NULL AND views IS NOT NULL
)
SELECT charted.message_id, charted.video_id, charted.views,
    searched.message_id AS matched_message_id, searched.author,
    charted.views - searched.views AS view_gain
FROM (SELECT * FROM used WHERE topic = 'trending') AS charted
LEFT JOIN (SELECT * FROM used WHERE topic = 'videos') AS searched
    ON searched.video_id = charted.video_id
    AND epoch_us(searched.sent_at) <= epoch_us(charted.sent_at)
    AND epoch_us(searched.sent_at) >= epoch_us(charted.sent_at) - 86400000000
QUALIFY row_number() OVER (
    PARTITION BY charted.message_id ORDER BY searched.sent_at DESC, searched.message_id DESC
) = 1
