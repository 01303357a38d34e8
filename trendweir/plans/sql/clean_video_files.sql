SELECT *
FROM (
    SELECT object ->> 'title' AS title, object ->> 'author' AS author,
        object ->> 'views' AS views, object ->> 'likes' AS likes, object ->> 'comments' AS comments
    FROM file_objects
    WHERE feed = 'videos'
)
WHERE COLUMNS(*) IS NOT NULL
