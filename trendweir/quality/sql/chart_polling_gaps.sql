SELECT chart_id,
    lag(fetched_at) OVER (PARTITION BY chart_id ORDER BY poll) AS gap_start,
    fetched_at AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000 AS gap_hours,
    (floor(gap_hours / 12 + 0.5) - 1)::INT AS missed_polls
FROM chart_polls
QUALIFY gap_hours > 18
