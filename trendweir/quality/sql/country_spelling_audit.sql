SELECT country AS spelling, count(*) AS records,
    first_value(country) OVER variants AS usual_spelling,
    first_value(count(*)) OVER variants AS usual_records
FROM listings_raw
WHERE country IS NOT NULL
GROUP BY country
WINDOW variants AS (
    PARTITION BY lower(trim(regexp_replace(country, '[\s\v]+', ' ', 'g')))
    ORDER BY count(*) DESC, country
)
QUALIFY spelling <> usual_spelling
