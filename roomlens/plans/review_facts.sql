-- Each review of a known listing with the listing's city and price.
WITH facts AS (
  SELECT r.id AS review_id, r.listing_id, r.reviewer_id, r.reviewer_name, l.city,
         TRY_CAST(NULLIF(replace(regexp_extract(l.price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price
  FROM reviews r JOIN listings l ON r.listing_id = l.id
)
SELECT review_id, listing_id, reviewer_id, reviewer_name, city, price FROM facts
