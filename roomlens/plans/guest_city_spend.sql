-- Nights and spend of every guest in every city.
WITH facts AS (
  SELECT r.id AS review_id, r.listing_id, r.reviewer_id, r.reviewer_name, l.city,
         TRY_CAST(NULLIF(replace(regexp_extract(l.price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price
  FROM reviews r JOIN listings l ON r.listing_id = l.id
)
SELECT city, reviewer_id, min(reviewer_name) AS reviewer_name, 3 * count(*) AS nights,
       (3 * sum(price))::BIGINT AS spent
FROM facts GROUP BY city, reviewer_id
