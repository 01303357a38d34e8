SELECT *,
    row_number() OVER (PARTITION BY chart_id ORDER BY fetched_at) AS poll,
    count(*) OVER (PARTITION BY chart_id) AS last_poll
FROM (SELECT DISTINCT chart_id, fetched_at FROM trending_raw)
