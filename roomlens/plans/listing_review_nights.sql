-- Per reviewed listing: reviews, distinct guests, guest nights and spend.
WITH r AS (
  SELECT listing_id, count(*) AS n_reviews, count(DISTINCT reviewer_id) AS n_reviewers
  FROM reviews GROUP BY listing_id
)
SELECT r.listing_id, r.n_reviews, r.n_reviewers, 3 * r.n_reviews AS guest_nights,
       3 * r.n_reviews * TRY_CAST(NULLIF(replace(regexp_extract(l.price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS guest_spend
FROM r JOIN listings l ON r.listing_id = l.id
