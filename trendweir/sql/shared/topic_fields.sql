SELECT *,
    object ->> 'video_id' AS video_id,
    object ->> 'title' AS title,
    object ->> 'author' AS author,
    object ->> 'category' AS category,
    object ->> 'views' AS views,
    object ->> 'likes' AS likes,
    object ->> 'comments' AS comments,
    object ->> 'published_date' AS published_date
FROM topic_objects
