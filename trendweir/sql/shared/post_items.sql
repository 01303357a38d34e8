SELECT response_id, fetched_at, search_term, slot::INT AS slot, item.created_at AS created_at,
    item.text AS text, item.public_metrics.like_count AS likes,
    item.public_metrics.retweet_count AS retweets
FROM (SELECT *, generate_subscripts(data, 1) AS slot, unnest(data) AS item FROM post_responses)
WHERE item IS NOT NULL
