SELECT * FROM trending_raw
