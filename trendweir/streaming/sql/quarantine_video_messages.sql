WITH fields AS (
    SELECT message_id, object, octet_length(value)::INT AS value_bytes,
        unnest([1, 2, 3, 4, 5, 6]) AS place,
        unnest(['video_id', 'title', 'author', 'views', 'likes', 'comments']) AS field_name,
        unnest([video_id, title, author, views, likes, comments]) AS text
    FROM topic_fields
    WHERE topic = 'videos'
), faults AS (
    SELECT *,
        regexp_extract(text, '^[\s\v]*([+-]?\d+)(\.\d+)?[\s\v]*$', 1) AS whole,
        CASE WHEN coalesce(value_bytes, 0) = 0 THEN 1
            WHEN object IS NULL THEN 2
            WHEN text IS NULL THEN 3
            WHEN place > 3 AND whole = '' THEN 4
            WHEN place > 3 AND TRY_CAST(whole AS INT) IS NULL THEN 5
        END AS fault
    FROM fields
)
SELECT message_id,
    ['empty', 'not_object', 'missing_field', 'bad_counter', 'overflow'][fault] AS reason,
    CASE WHEN fault > 2 THEN field_name END AS field_name,
    value_bytes
FROM faults
WHERE fault IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY fault, place) = 1
