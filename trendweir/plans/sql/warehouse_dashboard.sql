SELECT panel,
    (row_number() OVER (PARTITION BY panel ORDER BY value DESC, label NULLS LAST))::INT AS bar_rank,
    label, value, count(*) OVER (PARTITION BY panel) AS panel_labels, table_rows
FROM (
    SELECT *, (sum(size) OVER (PARTITION BY panel))::BIGINT AS table_rows
    FROM (
        SELECT 'author_views' AS panel, author AS label, total_views AS value, 1 AS size
        FROM author_total_rows
        UNION ALL
        SELECT 'category_views', category, sum(views), count(*)
        FROM labelled_trending_rows GROUP BY ALL
        UNION ALL
        SELECT 'listing_years', building_construction_year::VARCHAR, count(*), count(*)
        FROM large_listing_rows GROUP BY ALL
        UNION ALL
        SELECT 'country_prices', country, avg(price_per_sqm), 1
        FROM large_listing_rows GROUP BY country
        UNION ALL
        SELECT 'video_engagement', video_id, max(engagement_rate), count(*)
        FROM engagement_rows GROUP BY ALL
        UNION ALL
        SELECT 'live_categories', category, count(*), count(*)
        FROM trending_feed_rows GROUP BY ALL
    )
)
WHERE isfinite(value)
QUALIFY bar_rank <= 10
