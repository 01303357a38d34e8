SELECT 'author_totals' AS table_name, count(*) AS row_count FROM author_total_rows
UNION ALL
SELECT 'labelled_trending', count(*) FROM labelled_trending_rows
UNION ALL
SELECT 'large_listings', count(*) FROM large_listing_rows
UNION ALL
SELECT 'country_prices', count(*) FROM (SELECT DISTINCT country FROM large_listing_rows)
