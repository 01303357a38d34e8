WITH adverts AS (
    SELECT DISTINCT ON (url) listing_id, country, location, area, unit_price
    FROM measured_listings
    WHERE COLUMNS('^(unit_price|url|country|location)$') IS NOT NULL
    ORDER BY scraped_at DESC, listing_id DESC
), nearest AS (
    SELECT own.listing_id, other.listing_id AS other_id, other.unit_price * own.area AS estimate,
        row_number() OVER (
            PARTITION BY own.listing_id ORDER BY abs(other.area - own.area), other.listing_id
        ) AS turn
    FROM adverts AS own
    LEFT JOIN adverts AS other
        ON other.country = own.country AND other.location = own.location
        AND other.listing_id <> own.listing_id
    QUALIFY turn <= 5
)
SELECT listing_id, count(other_id)::INT AS comparables,
    arg_min(other_id, turn) AS nearest_listing_id, avg(estimate) AS estimated_price
FROM nearest
GROUP BY listing_id
