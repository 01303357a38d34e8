SELECT *,
    CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[') THEN body END AS elements
FROM collector_files
