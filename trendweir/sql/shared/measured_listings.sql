SELECT *,
    TRY_CAST(regexp_extract(apartment_total_area, '[0-9]+') AS DOUBLE) AS area,
    CASE WHEN area > 0 AND isfinite(area) AND price_in_usd > 0 AND isfinite(price_in_usd)
        THEN price_in_usd / area END AS unit_price,
    TRY_CAST(trunc(building_construction_year) AS INT) AS whole_year,
    CASE WHEN whole_year BETWEEN 1800 AND 2030 THEN whole_year END AS known_year
FROM listings_raw
