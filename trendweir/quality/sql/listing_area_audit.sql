WITH written AS (
    -- A group of four or more digits is no group of thousands, so the number ends before it.
    SELECT *,
        regexp_extract(
            regexp_replace(apartment_total_area, '[ \x{A0}](\d{4})', '|\1', 'g'),
            '\d+([ \x{A0}]\d{3})*([.,]\d+)?'
        ) AS number
    FROM measured_listings
)
SELECT listing_id, apartment_total_area AS area_text, area AS simple_area,
    TRY_CAST(replace(regexp_replace(number, '[ \x{A0}]', '', 'g'), ',', '.') AS DOUBLE)
        * CASE WHEN area_text ILIKE '%ft%' THEN 0.09290304::DOUBLE ELSE 1 END AS full_area,
    (simple_area > 100) <> (full_area > 100) AS changes_side
FROM written
WHERE simple_area <> full_area
