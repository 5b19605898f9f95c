-- Each change of a listing night's flag between two scrapes.
WITH seen AS (
  SELECT listing_id, date, scraped_at, min(available) AS available
  FROM calendar WHERE available IN ('t', 'f') GROUP BY ALL
), compared AS (
  SELECT *, lag(available) OVER w AS before, lag(scraped_at) OVER w AS previous_at
  FROM seen WINDOW w AS (PARTITION BY listing_id, date ORDER BY scraped_at)
)
SELECT listing_id, date, scraped_at AS changed_at, previous_at,
       CASE available WHEN 't' THEN 'booked' ELSE 'released' END AS change,
       (date - (scraped_at AT TIME ZONE 'UTC')::DATE)::INTEGER AS days_ahead
FROM compared WHERE before <> available
