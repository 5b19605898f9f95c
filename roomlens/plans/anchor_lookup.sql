-- The anchor listing's attributes for every request with a known anchor.
SELECT q.request_id, q.anchor_id, l.name, l.room_type, TRY_CAST(NULLIF(replace(regexp_extract(l.price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price,
       l.amenities, l.latitude, l.longitude
FROM alternative_requests q JOIN listings l ON q.anchor_id = l.id
