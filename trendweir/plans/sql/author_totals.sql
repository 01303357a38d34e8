SELECT * FROM author_total_rows
