SELECT to_timestamp((floor(epoch(sent_at) / 21600) - steps_back) * 21600) AS window_start,
    label AS category, count(*) AS messages, max(views) AS max_views,
    sum(likes) / nullif(sum(views), 0) AS engagement_rate
FROM (
    SELECT sent_at, label, views, likes, unnest([0, 1, 2, 3]) AS steps_back
    FROM counted_messages
    LEFT JOIN category_labels USING (category)
    WHERE topic = 'trending' AND category IS NOT NULL AND views IS NOT NULL AND likes IS NOT NULL
)
GROUP BY window_start, label
