WITH titles AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS label_videos, count(*) OVER () AS overall
    FROM (
        SELECT DISTINCT ON (video_id) label, title
        FROM labelled_records
        WHERE video_id IS NOT NULL AND title IS NOT NULL AND label IS NOT NULL
        ORDER BY fetched_at DESC, batch_id DESC, slot DESC
    )
), uses AS (
    SELECT label, label_videos, overall, word, count(*) AS videos,
        (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS all_videos
    FROM (
        SELECT *, unnest(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+'))) AS word
        FROM titles
    )
    GROUP BY label, label_videos, overall, word
)
SELECT label AS category,
    (row_number() OVER (
        PARTITION BY label ORDER BY videos / all_videos DESC, videos DESC, word
    ))::INT AS word_rank,
    word, videos, all_videos, (videos / label_videos) / (all_videos / overall) AS lift
FROM uses
WHERE videos >= 3
QUALIFY word_rank <= 10
