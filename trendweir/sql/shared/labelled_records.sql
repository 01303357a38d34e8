SELECT *,
    TRY_CAST(regexp_extract(
        published_date, '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?Z$', 1
    ) AS TIMESTAMP) AS published_at
FROM trending_raw
LEFT JOIN category_labels USING (category)
