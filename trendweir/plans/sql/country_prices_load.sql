SELECT country, avg(price_per_sqm) AS avg_price_per_sqm
FROM large_listing_rows
GROUP BY country
