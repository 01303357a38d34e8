WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY search_term) AS videos
    FROM (SELECT DISTINCT search_term, video_id FROM hit_ids)
)
SELECT a.search_term AS term_a, b.search_term AS term_b, a.videos AS videos_a, b.videos AS videos_b,
    count(*) AS shared_videos, count(*) / (a.videos + b.videos - count(*)) AS overlap
FROM found AS a
JOIN found AS b ON a.video_id = b.video_id AND a.search_term < b.search_term
GROUP BY term_a, term_b, a.videos, b.videos
