SELECT response_id, slot, chart_id, video_id, title, category, views, likes, comments,
    published_date
FROM chart_items
