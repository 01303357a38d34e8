SELECT feed, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day,
    count(*) AS files,
    count(*) - count(elements) AS bad_files,
    count(*) FILTER (json_array_length(elements) = 0) AS empty_files,
    coalesce(sum(json_array_length(elements)), 0)::BIGINT AS records,
    max(landed_at) FILTER (elements IS NOT NULL) AS last_good_at
FROM file_arrays
GROUP BY feed, landed_day
