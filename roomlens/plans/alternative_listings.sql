-- For each request, the top_n listings of the anchor's room type, free on the date,
-- under the price cap and within the radius, by shared amenities then id.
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
), pairs AS (
  SELECT q.request_id, q.top_n, c.id, c.name, c.price, c.latitude, c.longitude,
         6372.8 * (2 * asin(sqrt(CASE WHEN (pow(sin(radians(c.latitude - q.a_lat) / 2), 2) + pow(sin(radians(c.longitude - q.a_lon) / 2), 2) * cos(radians(q.a_lat)) * cos(radians(c.latitude))) > 1 THEN 1.0 ELSE (pow(sin(radians(c.latitude - q.a_lat) / 2), 2) + pow(sin(radians(c.longitude - q.a_lon) / 2), 2) * cos(radians(q.a_lat)) * cos(radians(c.latitude))) END))) AS distance,
         q.max_km, c.amenities, q.a_amenities
  FROM anchored q
  JOIN free f ON f.date = q.date
  JOIN lst c ON c.id = f.listing_id AND c.room_type = q.a_room_type
  WHERE c.price::BIGINT * 100 < q.a_price::BIGINT * (100 + q.price_percent) AND c.id <> q.anchor_id
), near AS (
  SELECT *, coalesce(list_sum(list_transform(list_intersect(amenities, a_amenities), lambda x: least(len(list_filter(amenities, lambda y: y = x)), len(list_filter(a_amenities, lambda y: y = x))))), 0)::INTEGER AS number_of_common_amenities
  FROM pairs WHERE distance <= max_km
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY number_of_common_amenities DESC, id) AS rank
  FROM near
)
SELECT request_id, rank::INTEGER AS rank, id AS listing_id, name AS listing_name, number_of_common_amenities,
       distance, price, latitude AS lat, longitude AS lon
FROM ranked WHERE rank <= top_n
