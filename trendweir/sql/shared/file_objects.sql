SELECT *
FROM (
    SELECT file_id, feed,
        generate_subscripts(json_extract(elements, '$[*]'), 1)::INT AS slot,
        unnest(json_extract(elements, '$[*]')) AS object
    FROM file_arrays
)
WHERE json_type(object) = 'OBJECT'
