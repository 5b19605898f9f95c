-- Every other positioned listing within each request's radius of its anchor.
WITH lst AS (
  SELECT id, name, room_type, TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price, CASE WHEN amenities IS NULL THEN NULL
       ELSE list_transform(string_split(amenities, ','),
                           lambda w: trim(lower(regexp_replace(w, '[^a-zA-Z0-9 -]', '', 'g')))) END AS amenities,
         latitude, longitude
  FROM listings
), anchored AS (
  SELECT q.*, a.room_type AS a_room_type, a.price AS a_price, a.amenities AS a_amenities,
         a.latitude AS a_lat, a.longitude AS a_lon
  FROM alternative_requests q JOIN lst a ON q.anchor_id = a.id
), free AS (
  SELECT DISTINCT listing_id, date FROM calendar WHERE available = 'f'
), d AS (
  SELECT q.request_id, c.id AS listing_id, q.max_km,
         6372.8 * (2 * asin(sqrt(CASE WHEN (pow(sin(radians(c.latitude - q.a_lat) / 2), 2) + pow(sin(radians(c.longitude - q.a_lon) / 2), 2) * cos(radians(q.a_lat)) * cos(radians(c.latitude))) > 1 THEN 1.0 ELSE (pow(sin(radians(c.latitude - q.a_lat) / 2), 2) + pow(sin(radians(c.longitude - q.a_lon) / 2), 2) * cos(radians(q.a_lat)) * cos(radians(c.latitude))) END))) AS distance
  FROM anchored q, lst c
  WHERE q.a_lat IS NOT NULL AND q.a_lon IS NOT NULL AND q.max_km IS NOT NULL
    AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND c.id <> q.anchor_id
)
SELECT request_id, listing_id, distance FROM d WHERE distance <= max_km
