-- Each request in turn takes its best candidate that no earlier request took for the same date.
WITH RECURSIVE lst AS (
  SELECT id, room_type, TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price,
         CASE WHEN amenities IS NULL THEN NULL
              ELSE list_transform(string_split(amenities, ','),
                                  lambda w: trim(lower(regexp_replace(w, '[^a-zA-Z0-9 -]', '', 'g')))) END AS amenities,
         latitude, longitude
  FROM listings
), queue AS (
  SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn FROM alternative_requests
), pairs AS (
  SELECT q.turn, q.request_id, q.date, c.id, c.price, q.max_km, c.amenities, a.amenities AS a_amenities,
         pow(sin(radians(c.latitude - a.latitude) / 2), 2)
         + pow(sin(radians(c.longitude - a.longitude) / 2), 2) * cos(radians(a.latitude)) * cos(radians(c.latitude)) AS h
  FROM queue q
  JOIN lst a ON q.anchor_id = a.id
  JOIN (SELECT DISTINCT listing_id, date FROM calendar WHERE available = 'f') f ON f.date = q.date
  JOIN lst c ON c.id = f.listing_id AND c.room_type = a.room_type AND c.id <> a.id
  WHERE c.price::BIGINT * 100 < a.price::BIGINT * (100 + q.price_percent)
), near AS (
  SELECT turn, date, id, price, 6372.8 * (2 * asin(sqrt(least(h, 1.0)))) AS distance,
         coalesce(list_sum(list_transform(list_intersect(amenities, a_amenities), lambda x: least(len(list_filter(amenities, lambda y: y = x)), len(list_filter(a_amenities, lambda y: y = x))))), 0)::INTEGER AS common
  FROM pairs WHERE 6372.8 * (2 * asin(sqrt(least(h, 1.0)))) <= max_km
), choices AS (
  SELECT turn, list({'date': date, 'id': id} ORDER BY common DESC, id) AS wishes FROM near GROUP BY turn
), served(turn, taken, pick) AS (
  SELECT 0::BIGINT, []::STRUCT(date DATE, id BIGINT)[], NULL::STRUCT(date DATE, id BIGINT)
  UNION ALL
  SELECT turn, CASE WHEN pick IS NULL THEN taken ELSE list_append(taken, pick) END, pick
  FROM (
    SELECT s.turn + 1 AS turn, s.taken, list_filter(c.wishes, lambda x: NOT list_contains(s.taken, x))[1] AS pick
    FROM served s LEFT JOIN choices c ON c.turn = s.turn + 1
    WHERE s.turn < (SELECT count(*) FROM queue)
  )
)
SELECT q.request_id, q.date, n.id AS listing_id, n.common AS number_of_common_amenities, n.distance, n.price
FROM queue q JOIN served s USING (turn) LEFT JOIN near n ON n.turn = q.turn AND n.id = s.pick.id
