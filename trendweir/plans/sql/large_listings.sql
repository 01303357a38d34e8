SELECT * FROM large_listing_rows
