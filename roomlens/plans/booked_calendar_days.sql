-- Booked calendar rows of known listings with host, city and listing price.
SELECT c.listing_id, c.date, c.scraped_at, l.host_id, l.city, TRY_CAST(NULLIF(replace(regexp_extract(l.price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price
FROM calendar c JOIN listings l ON c.listing_id = l.id
WHERE c.available = 't'
