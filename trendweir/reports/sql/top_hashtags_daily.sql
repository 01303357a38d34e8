WITH daily AS (
    SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS post_day, lower(tag) AS hashtag,
        count(DISTINCT (created_at, text)) AS posts
    FROM (
        SELECT *, unnest(regexp_extract_all(text, '#([\p{L}\p{Nd}_]+)', 1)) AS tag
        FROM unique_posts
    )
    GROUP BY post_day, hashtag
)
SELECT today.post_day,
    (row_number() OVER (PARTITION BY today.post_day ORDER BY today.posts DESC, today.hashtag))::INT
        AS tag_rank,
    today.hashtag, today.posts, coalesce(yesterday.posts, 0) AS previous_posts
FROM daily AS today
LEFT JOIN daily AS yesterday
    ON yesterday.hashtag = today.hashtag AND yesterday.post_day = today.post_day - 1
QUALIFY tag_rank <= 10
