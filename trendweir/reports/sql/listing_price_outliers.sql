SELECT listing_id, unit_price AS price_per_sqm,
    CASE WHEN count(location) OVER place >= 10 THEN 'location' ELSE 'country' END AS peer_level,
    CASE peer_level WHEN 'location' THEN quantile_disc(unit_price, 0.5) OVER place
        ELSE quantile_disc(unit_price, 0.5) OVER (PARTITION BY country) END AS peer_median,
    CASE WHEN unit_price > 4 * peer_median THEN 'high'
        WHEN unit_price < peer_median / 4 THEN 'low' END AS direction
FROM measured_listings
WHERE unit_price IS NOT NULL AND country IS NOT NULL
WINDOW place AS (PARTITION BY country, location)
QUALIFY direction IS NOT NULL
