WITH candidates AS (
    SELECT listing_id, known_year,
        CASE WHEN country IS NOT NULL AND location IS NOT NULL AND count(known_year) OVER place >= 5
            THEN quantile_disc(known_year, 0.5) OVER place END AS local_year,
        CASE WHEN country IS NOT NULL AND count(known_year) OVER nation >= 5
            THEN quantile_disc(known_year, 0.5) OVER nation END AS national_year,
        quantile_disc(known_year, 0.5) OVER () AS overall_year
    FROM measured_listings
    WINDOW place AS (PARTITION BY country, location), nation AS (PARTITION BY country)
)
SELECT listing_id,
    coalesce(known_year, local_year, national_year, overall_year) AS construction_year,
    CASE WHEN known_year IS NOT NULL THEN 'given'
        WHEN local_year IS NOT NULL THEN 'location'
        WHEN national_year IS NOT NULL THEN 'country'
        WHEN overall_year IS NOT NULL THEN 'all' END AS year_source
FROM candidates
