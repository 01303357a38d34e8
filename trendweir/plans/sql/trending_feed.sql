SELECT * FROM trending_feed_rows
