SELECT * FROM chart_items
