SELECT * FROM labelled_trending_rows
