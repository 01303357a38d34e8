SELECT quantile_disc(whole_year, 0.5) AS building_construction_year FROM measured_listings
