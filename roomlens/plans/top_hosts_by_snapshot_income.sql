-- Top hosts per city, each listing day counted once from its latest scrape.
WITH cur AS (
  SELECT listing_id, available,
         row_number() OVER (PARTITION BY listing_id, date
                            ORDER BY scraped_at DESC, available ASC NULLS LAST, price ASC NULLS LAST) AS k
  FROM calendar
), nights AS (
  SELECT listing_id, count(*) AS nights FROM cur WHERE k = 1 AND available = 't' GROUP BY listing_id
), l AS (
  SELECT id, host_id, host_name, city, TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price FROM listings
), income AS (
  SELECT l.city, l.host_id, min(l.host_name) AS host_name,
         sum(l.price::BIGINT * n.nights)::BIGINT AS income
  FROM l LEFT JOIN nights n ON l.id = n.listing_id
  GROUP BY l.city, l.host_id
  HAVING sum(l.price::BIGINT * n.nights) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY income DESC, host_id) AS rank FROM income
)
SELECT city, rank, host_id, host_name, income FROM r WHERE rank <= 3
