WITH cells AS (
    SELECT 'videos_raw' AS table_name,
        unnest(['video_id', 'title', 'author', 'views', 'likes', 'comments']) AS column_name,
        unnest([video_id, title, author, views, likes, comments]) AS text
    FROM videos_raw
    UNION ALL BY NAME
    SELECT 'trending_raw' AS table_name,
        unnest(['video_id', 'title', 'category', 'published_date']) AS column_name,
        unnest([video_id, title, category, published_date]) AS text
    FROM trending_raw
    UNION ALL BY NAME
    SELECT 'trending_raw' AS table_name, unnest(['views', 'likes', 'comments']) AS column_name,
        unnest([views, likes, comments]) AS whole
    FROM trending_raw
    UNION ALL BY NAME
    SELECT 'listings_raw' AS table_name, unnest(['country', 'apartment_total_area']) AS column_name,
        unnest([country, apartment_total_area]) AS text
    FROM listings_raw
    UNION ALL BY NAME
    SELECT 'listings_raw' AS table_name,
        unnest(['price_in_usd', 'building_construction_year']) AS column_name,
        unnest([price_in_usd, building_construction_year]) AS floating
    FROM listings_raw
)
SELECT table_name, column_name,
    count(*) AS row_count,
    count(*) - count(text) - count(whole) - count(floating) AS null_count,
    count(*) FILTER (text IN ('', 'N/A') OR isnan(floating)) AS placeholder_count,
    count(DISTINCT text) + count(DISTINCT whole) + count(DISTINCT floating) AS distinct_count,
    max(length(text))::INT AS max_length
FROM cells
GROUP BY table_name, column_name
