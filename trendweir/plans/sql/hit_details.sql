SELECT * FROM detail_items SEMI JOIN hit_ids USING (run_id, video_id)
