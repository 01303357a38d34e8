SELECT * FROM videos_raw
