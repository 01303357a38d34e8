SELECT search_term, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS post_day, count(*) AS posts,
    count(*) FILTER (starts_with(text, 'RT @')) AS reposts, sum(likes)::BIGINT AS total_likes,
    sum(retweets)::BIGINT AS total_retweets, max(likes) AS max_likes
FROM (
    SELECT search_term, created_at, text, coalesce(max(likes), 0) AS likes,
        coalesce(max(retweets), 0) AS retweets
    FROM post_items
    WHERE created_at IS NOT NULL AND text IS NOT NULL
    GROUP BY search_term, created_at, text
)
GROUP BY search_term, post_day
