SELECT search_term,
    (row_number() OVER (PARTITION BY search_term ORDER BY count(*) DESC, author))::INT
        AS author_rank,
    author, count(*) AS hits, count(DISTINCT video_id) AS videos,
    count(*) / sum(count(*)) OVER (PARTITION BY search_term) AS hit_share
FROM (
    SELECT run_id, video_id, search_term, min(author) AS author
    FROM hit_ids
    JOIN detail_items USING (run_id, video_id)
    GROUP BY run_id, video_id, search_term
)
WHERE author IS NOT NULL
GROUP BY search_term, author
QUALIFY author_rank <= 10
