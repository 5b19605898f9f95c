-- Listings of the anchor's room type, free on the date and under the price cap.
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
)
SELECT DISTINCT q.request_id, c.id AS listing_id, c.price
FROM anchored q
JOIN free f ON f.date = q.date
JOIN lst c ON c.id = f.listing_id AND c.room_type = q.a_room_type
WHERE c.price::BIGINT * 100 < q.a_price::BIGINT * (100 + q.price_percent) AND c.id <> q.anchor_id
