SELECT author, sum(views) AS total_views, avg(likes) AS avg_likes, sum(comments) AS total_comments
FROM (
    SELECT author,
        TRY_CAST(regexp_extract(
            COLUMNS('^(views|likes|comments)$'),
            '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
        ) AS DOUBLE) AS "\1"
    FROM videos_raw
    WHERE COLUMNS('^(title|author|views|likes|comments)$') IS NOT NULL
)
GROUP BY author
