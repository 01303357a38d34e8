SELECT response_id, slot, run_id, video_id, title, author, views, likes, comments
FROM detail_items
SEMI JOIN hit_ids USING (run_id, video_id)
