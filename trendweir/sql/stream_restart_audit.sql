SELECT topic, sent.topic_partition,
    count(*) AS messages,
    count(loaded.views) AS rows_loaded,
    count(*) - count(loaded.views) AS rows_dropped,
    coalesce(sum(loaded.views), 0)::BIGINT AS total_views
FROM topic_objects AS sent
LEFT JOIN (SELECT * FROM complete_messages WHERE fits_32_bits) AS loaded USING (topic, message_id)
GROUP BY topic, sent.topic_partition
