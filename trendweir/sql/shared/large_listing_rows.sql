SELECT listing_id, scraped_at, url, image, title, country, location, apartment_rooms,
    area::FLOAT AS apartment_total_area, price_in_usd,
    coalesce(whole_year, (SELECT quantile_disc(whole_year, 0.5) FROM measured_listings))
        AS building_construction_year,
    price_in_usd / area AS price_per_sqm
FROM measured_listings
WHERE area > 100
