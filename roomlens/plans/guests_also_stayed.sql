-- The ten other listings that share most guests with each listing.
WITH stays AS (
  SELECT DISTINCT reviewer_id, listing_id FROM reviews WHERE listing_id IN (SELECT id FROM listings)
), pairs AS (
  SELECT a.listing_id, b.listing_id AS other_id, count(*) AS common_guests
  FROM stays a JOIN stays b ON a.reviewer_id = b.reviewer_id AND a.listing_id <> b.listing_id
  GROUP BY ALL
)
SELECT listing_id, row_number() OVER w AS rank, other_id, common_guests
FROM pairs
WINDOW w AS (PARTITION BY listing_id ORDER BY common_guests DESC, other_id)
QUALIFY row_number() OVER w <= 10
