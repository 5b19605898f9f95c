-- Runs of consecutive free nights that are at least as long as the listing's minimum.
WITH cur AS (
  SELECT listing_id, date, available,
         row_number() OVER (PARTITION BY listing_id, date
                            ORDER BY scraped_at DESC, available ASC NULLS LAST) AS k
  FROM calendar
), free AS (
  SELECT listing_id, date, lag(date) OVER (PARTITION BY listing_id ORDER BY date) AS before
  FROM cur WHERE k = 1 AND available = 'f'
), numbered AS (
  SELECT listing_id, date,
         sum(CASE WHEN before = date - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY listing_id ORDER BY date) AS run
  FROM free
), runs AS (
  SELECT listing_id, min(date) AS first_night, max(date) AS last_night, count(*)::INTEGER AS nights
  FROM numbered GROUP BY listing_id, run
)
SELECT r.* FROM runs r JOIN listings l ON l.id = r.listing_id
WHERE l.minimum_nights IS NULL OR r.nights >= l.minimum_nights
