SELECT country, listings, q1, median, q3,
    list_avg([price FOR price IN prices IF price BETWEEN q1 AND q3]) AS iqr_mean
FROM (
    SELECT country, count(*) AS listings, list_sort(list(unit_price)) AS prices,
        prices[(listings + 3) // 4] AS q1,
        prices[(listings + 1) // 2] AS median,
        prices[(3 * listings + 3) // 4] AS q3
    FROM measured_listings
    WHERE unit_price IS NOT NULL
    GROUP BY country
)
