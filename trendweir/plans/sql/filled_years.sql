SELECT listing_id,
    coalesce(whole_year, quantile_disc(whole_year, 0.5) OVER ()) AS building_construction_year
FROM measured_listings
