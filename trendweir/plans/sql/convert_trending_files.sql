SELECT file_id, slot, object ->> 'video_id' AS video_id, object ->> 'title' AS title,
    object ->> 'category' AS category,
    TRY_CAST(regexp_extract(json_extract(object, 'views'), '^-?\d+$') AS BIGINT) AS views,
    TRY_CAST(regexp_extract(json_extract(object, 'likes'), '^-?\d+$') AS BIGINT) AS likes,
    TRY_CAST(regexp_extract(json_extract(object, 'comments'), '^-?\d+$') AS BIGINT) AS comments,
    object ->> 'published_date' AS published_date
FROM file_objects
WHERE feed = 'trending'
