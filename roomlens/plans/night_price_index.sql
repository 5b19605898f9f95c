-- Asked prices per city and night against each listing's usual price.
WITH cur AS (
  SELECT listing_id, date, TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price,
         row_number() OVER (PARTITION BY listing_id, date
                            ORDER BY scraped_at DESC, available ASC NULLS LAST, calendar.price ASC NULLS LAST) AS k
  FROM calendar
), priced AS (
  SELECT l.city, c.listing_id, c.date, c.price
  FROM cur c JOIN listings l ON l.id = c.listing_id WHERE c.k = 1 AND c.price > 0
), usual AS (
  SELECT listing_id, median(price) AS usual FROM priced GROUP BY listing_id
)
SELECT city, date, count(*) AS n_listings, median(price) AS median_price, median(price / usual) AS price_index
FROM priced JOIN usual USING (listing_id) GROUP BY city, date
