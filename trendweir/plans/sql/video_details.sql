SELECT * FROM detail_items
