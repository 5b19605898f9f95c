-- One current row per listing and day: latest scrape, then 'f' first, then smallest price.
WITH ranked AS (
  SELECT listing_id, date, available, price, scraped_at,
         count(*) OVER (PARTITION BY listing_id, date) AS n_rows,
         row_number() OVER (PARTITION BY listing_id, date
                            ORDER BY scraped_at DESC, available ASC NULLS LAST, price ASC NULLS LAST) AS k
  FROM calendar
)
SELECT listing_id, date, available, price, scraped_at, n_rows FROM ranked WHERE k = 1
