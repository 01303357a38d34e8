SELECT * EXCLUDE (text),
    CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
FROM (
    SELECT 'videos' AS topic, *, TRY(decode(value)) AS text FROM video_messages
    UNION ALL
    SELECT 'trending', *, TRY(decode(value)) FROM trending_messages
)
