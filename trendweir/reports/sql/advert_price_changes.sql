SELECT url, lag(scraped_at) OVER history AS changed_after, scraped_at AS changed_by,
    lag(price_in_usd) OVER history AS old_price, price_in_usd AS new_price,
    new_price / old_price - 1 AS relative_change
FROM (
    SELECT DISTINCT ON (url, scraped_at) url, scraped_at, price_in_usd
    FROM listings_raw
    WHERE url IS NOT NULL AND price_in_usd > 0 AND isfinite(price_in_usd)
    ORDER BY listing_id DESC
)
WINDOW history AS (PARTITION BY url ORDER BY scraped_at)
QUALIFY old_price <> new_price
