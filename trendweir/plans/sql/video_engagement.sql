SELECT * FROM engagement_rows
