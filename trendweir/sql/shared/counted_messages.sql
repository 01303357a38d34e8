SELECT * EXCLUDE (views, likes, comments),
    TRY_CAST(regexp_extract(COLUMNS('^(views|likes|comments)$'), '^\d{1,15}$') AS BIGINT) AS "\1"
FROM topic_fields
