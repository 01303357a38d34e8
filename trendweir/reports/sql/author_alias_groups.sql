WITH RECURSIVE credits AS (
    SELECT DISTINCT author, video_id FROM videos_raw WHERE author <> ''
), links AS (
    SELECT DISTINCT one.author AS here, other.author AS there
    FROM credits AS one
    JOIN credits AS other USING (video_id)
), reachable AS (
    SELECT author, author AS here FROM credits
    UNION
    SELECT author, there FROM reachable JOIN links USING (here)
), members AS (
    SELECT author, min(here) AS group_author FROM reachable GROUP BY author
), channels AS (
    SELECT group_author, count(DISTINCT author) AS group_size,
        last(author ORDER BY fetched_at, batch_id, slot) AS current_author,
        count(DISTINCT video_id) AS group_videos
    FROM members
    JOIN videos_raw USING (author)
    GROUP BY group_author
)
SELECT * FROM members JOIN channels USING (group_author)
