-- Typed calendar rows with the first reason a row cannot count.
SELECT c.listing_id, c.date, c.scraped_at,
       CASE c.available WHEN 't' THEN true WHEN 'f' THEN false END AS booked,
       TRY_CAST(NULLIF(replace(regexp_extract(c.price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS day_price,
       CASE WHEN c.available IS NULL OR c.available NOT IN ('t', 'f') THEN 'no_flag'
            WHEN l.id IS NULL THEN 'unknown_listing' END AS issue
FROM calendar c LEFT JOIN (SELECT DISTINCT id FROM listings) l ON c.listing_id = l.id
