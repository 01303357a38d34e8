SELECT views, count(*) AS records,
    TRY_CAST(regexp_extract(views, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
        AS DOUBLE) AS in_batch,
    TRY_CAST(regexp_extract(views, '^[\s\v]*([+-]?\d+)(\.\d+)?[\s\v]*$', 1) AS INT) AS in_stream,
    TRY_CAST(regexp_extract(views, '^\d{1,15}$') AS BIGINT) AS in_reports
FROM videos_raw
GROUP BY views
