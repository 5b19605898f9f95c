-- Each host's calendar income over all cities.
WITH nights AS (
  SELECT listing_id, count(*) AS nights FROM calendar WHERE available = 't' GROUP BY listing_id
), l AS (
  SELECT id, host_id, host_name, TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price FROM listings
)
SELECT l.host_id, min(l.host_name) AS host_name,
       count(l.price::BIGINT * n.nights) AS n_listings,
       sum(l.price::BIGINT * n.nights)::BIGINT AS income
FROM l LEFT JOIN nights n ON l.id = n.listing_id
GROUP BY l.host_id
HAVING sum(l.price::BIGINT * n.nights) IS NOT NULL
