SELECT country, known_year // 10 * 10 AS decade, count(*) AS listings,
    avg(unit_price) FILTER (area <= 50) AS price_small,
    avg(unit_price) FILTER (area > 50 AND area <= 100) AS price_medium,
    avg(unit_price) FILTER (area > 100 AND area <= 200) AS price_large,
    avg(unit_price) FILTER (area > 200) AS price_very_large
FROM measured_listings
WHERE unit_price IS NOT NULL
GROUP BY ALL
