SELECT video_id, title, label AS category, views::INT AS views, likes::INT AS likes,
    comments::INT AS comments, published_date
FROM labelled_records
WHERE COLUMNS('^(video_id|title|category|published_date)$') IS NOT NULL
    AND TRY_CAST(COLUMNS('^(views|likes|comments)$') AS INT) IS NOT NULL
