-- Spend of every guest over all cities, three nights per review.
WITH facts AS (
  SELECT r.id AS review_id, r.listing_id, r.reviewer_id, r.reviewer_name, l.city,
         TRY_CAST(NULLIF(replace(regexp_extract(l.price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price
  FROM reviews r JOIN listings l ON r.listing_id = l.id
)
SELECT reviewer_id, min(reviewer_name) AS reviewer_name, (3 * sum(price))::BIGINT AS spent
FROM facts WHERE price IS NOT NULL GROUP BY reviewer_id
