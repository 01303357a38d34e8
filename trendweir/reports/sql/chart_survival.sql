WITH stays AS (
    SELECT count(*) AS polls, bool_or(poll = last_poll) AS is_ongoing
    FROM (
        SELECT *, poll - row_number() OVER (PARTITION BY chart_id, video_id ORDER BY poll) AS streak
        FROM chart_positions
    )
    GROUP BY chart_id, video_id, streak
)
SELECT *, product(1 - ended / greatest(at_risk - ongoing, 1)) OVER (ORDER BY polls) AS survival
FROM (
    SELECT polls, (sum(count(*)) OVER (ORDER BY polls DESC))::BIGINT AS at_risk,
        count(*) FILTER (NOT is_ongoing) AS ended, count(*) FILTER (is_ongoing) AS ongoing
    FROM stays
    GROUP BY polls
)
