SELECT listing_id, scraped_at, url, image, title, country, location, apartment_rooms,
    area AS apartment_total_area, price_in_usd, whole_year AS building_construction_year,
    CASE WHEN area > 0 THEN price_in_usd / area END AS price_per_sqm
FROM measured_listings
