SELECT response_id, chart_id, fetched_at, slot::INT AS slot, item.id AS video_id,
    item.snippet.title AS title, item.snippet.categoryId AS category,
    TRY_CAST(regexp_extract(
        coalesce(COLUMNS('^(views|likes|comments)$'), '0'), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1
    ) AS BIGINT) AS "\1",
    item.snippet.publishedAt AS published_date
FROM (
    SELECT *, item.statistics.viewCount AS views, item.statistics.likeCount AS likes,
        item.statistics.commentCount AS comments
    FROM (
        SELECT *, generate_subscripts(items, 1) AS slot, unnest(items) AS item
        FROM trending_responses
    )
)
WHERE item IS NOT NULL
