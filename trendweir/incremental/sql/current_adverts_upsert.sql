SELECT url,
    last(listing_id ORDER BY turn) AS listing_id,
    last(country ORDER BY turn) AS country,
    last(location ORDER BY turn) AS location,
    last(apartment_total_area ORDER BY turn) AS apartment_total_area,
    max(scraped_at) AS last_scraped_at,
    count(*) AS scrapes,
    arg_min(price, turn) AS first_price,
    arg_max(price, turn) AS last_price,
    last_price / first_price AS price_ratio
FROM (
    SELECT *, row_number() OVER (ORDER BY scraped_at, listing_id) AS turn,
        CASE WHEN price_in_usd > 0 AND isfinite(price_in_usd) THEN price_in_usd END AS price
    FROM listings_raw
)
WHERE url IS NOT NULL
GROUP BY url
