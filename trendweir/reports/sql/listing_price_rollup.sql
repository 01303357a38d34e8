SELECT CASE grouping(country, location) WHEN 0 THEN 'location' WHEN 1 THEN 'country' ELSE 'all' END
        AS grain,
    country, location, count(*) AS listings, count(DISTINCT url) AS adverts,
    count(unit_price) AS priced_listings, avg(unit_price) AS avg_price_per_sqm,
    sum(price_in_usd) FILTER (unit_price IS NOT NULL) / sum(area) FILTER (unit_price IS NOT NULL)
        AS pooled_price_per_sqm
FROM measured_listings
GROUP BY ROLLUP (country, location)
