SELECT country, avg(price_in_usd / area) AS avg_price_per_sqm
FROM measured_listings
WHERE area > 100
GROUP BY country
