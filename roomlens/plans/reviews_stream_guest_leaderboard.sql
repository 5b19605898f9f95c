-- The three guests with most nights in each city.
WITH facts AS (
  SELECT r.id AS review_id, r.listing_id, r.reviewer_id, r.reviewer_name, l.city,
         TRY_CAST(NULLIF(replace(regexp_extract(l.price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price
  FROM reviews r JOIN listings l ON r.listing_id = l.id
), g AS (
  SELECT city, reviewer_id, min(reviewer_name) AS reviewer_name, 3 * count(*) AS nights
  FROM facts GROUP BY city, reviewer_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY nights DESC, reviewer_id) AS rank FROM g
)
SELECT city, rank, reviewer_id, reviewer_name, nights FROM r WHERE rank <= 3
