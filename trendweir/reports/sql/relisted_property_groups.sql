WITH RECURSIVE links AS (
    SELECT one.listing_id AS here, other.listing_id AS there
    FROM listings_raw AS one JOIN listings_raw AS other USING (url) WHERE url <> ''
    UNION
    SELECT one.listing_id, other.listing_id
    FROM listings_raw AS one JOIN listings_raw AS other USING (image) WHERE image <> ''
), reachable AS (
    SELECT listing_id, listing_id AS here FROM listings_raw
    UNION
    SELECT listing_id, there FROM reachable JOIN links USING (here)
)
SELECT listing_id, property_id, count(*) OVER (PARTITION BY property_id) AS property_rows,
    row_number() OVER (PARTITION BY property_id ORDER BY scraped_at DESC, listing_id DESC) = 1
        AS is_current
FROM (SELECT listing_id, min(here) AS property_id FROM reachable GROUP BY listing_id)
JOIN listings_raw USING (listing_id)
