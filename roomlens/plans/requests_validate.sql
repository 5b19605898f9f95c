-- Every request with the first failing check, NULL when valid.
WITH a AS (SELECT id, TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price, latitude, longitude FROM listings),
dates AS (SELECT DISTINCT date FROM calendar)
SELECT q.request_id, q.anchor_id, q.date, q.price_percent, q.max_km, q.top_n, q.requested_at,
       CASE WHEN a.id IS NULL THEN 'unknown_anchor'
            WHEN a.price IS NULL THEN 'anchor_unpriced'
            WHEN a.latitude IS NULL OR a.longitude IS NULL THEN 'anchor_unplaced'
            WHEN q.max_km IS NULL OR q.max_km < 0 THEN 'bad_radius'
            WHEN q.price_percent < 0 THEN 'bad_percent'
            WHEN q.top_n < 1 THEN 'bad_top_n'
            WHEN q.date NOT IN (SELECT date FROM dates) THEN 'date_outside_calendar'
       END AS reason
FROM alternative_requests q LEFT JOIN a ON q.anchor_id = a.id
