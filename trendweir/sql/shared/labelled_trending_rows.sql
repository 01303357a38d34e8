SELECT title, label AS category, views, likes, comments, published_date
FROM labelled_records
WHERE COLUMNS('^(title|category|views|likes|comments|published_date)$') IS NOT NULL
