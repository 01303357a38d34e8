SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day,
    sum(copies)::BIGINT AS landed_records,
    count(*) AS kept_records,
    count(DISTINCT batch_id) AS batches,
    count(*) - count(title) AS null_titles,
    coalesce(sum(length(title)), 0)::BIGINT AS title_chars
FROM (SELECT batch_id, slot, landed_at, title, count(*) AS copies FROM videos_raw GROUP BY ALL)
GROUP BY landed_day
