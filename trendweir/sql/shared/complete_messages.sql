SELECT *,
    least(views, likes, comments) >= -2147483648
        AND greatest(views, likes, comments) <= 2147483647 AS fits_32_bits
FROM (
    SELECT * EXCLUDE (views, likes, comments),
        TRY_CAST(regexp_extract(
            COLUMNS('^(views|likes|comments)$'), '^[\s\v]*([+-]?\d+)(\.\d+)?[\s\v]*$', 1
        ) AS BIGINT) AS "\1"
    FROM topic_fields
)
WHERE COLUMNS('^(video_id|title|views|likes|comments)$') IS NOT NULL
    AND CASE topic WHEN 'videos' THEN author ELSE category || published_date END IS NOT NULL
