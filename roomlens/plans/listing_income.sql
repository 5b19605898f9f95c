-- Price times booked nights of each priced, booked listing.
WITH nights AS (
  SELECT listing_id, count(*) AS nights FROM calendar WHERE available = 't' GROUP BY listing_id
), l AS (SELECT id, host_id, city, TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price FROM listings)
SELECT l.id AS listing_id, l.host_id, l.city, n.nights, l.price::BIGINT * n.nights AS income
FROM l JOIN nights n ON l.id = n.listing_id
WHERE l.price IS NOT NULL
