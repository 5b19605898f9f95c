-- Typed listings: whole-dollar price, its parse flag and amenity arrays.
SELECT id, name, host_id, host_name, city, room_type, TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price,
       TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) IS NOT NULL AS price_ok, reviews_per_month, description,
       CASE WHEN amenities IS NULL THEN NULL
       ELSE list_transform(string_split(amenities, ','),
                           lambda w: trim(lower(regexp_replace(w, '[^a-zA-Z0-9 -]', '', 'g')))) END AS amenities, latitude, longitude
FROM listings
