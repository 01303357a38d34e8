SELECT * FROM hit_ids
