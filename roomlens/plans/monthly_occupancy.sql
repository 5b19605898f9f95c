-- Per city and month: listings, current listing days, booked days and booked share.
WITH ranked AS (
  SELECT listing_id, date, available,
         row_number() OVER (PARTITION BY listing_id, date
                            ORDER BY scraped_at DESC, available ASC NULLS LAST, price ASC NULLS LAST) AS k
  FROM calendar
), cur AS (
  SELECT listing_id, date_trunc('month', date)::DATE AS month, available
  FROM ranked WHERE k = 1 AND available IN ('t', 'f')
)
SELECT l.city, c.month,
       count(DISTINCT c.listing_id) AS n_listings,
       count(*) AS days,
       count(*) FILTER (WHERE c.available = 't') AS booked_days,
       (count(*) FILTER (WHERE c.available = 't'))::DOUBLE / count(*) AS booked_share
FROM cur c JOIN listings l ON c.listing_id = l.id
GROUP BY l.city, c.month
