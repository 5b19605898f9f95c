-- Normalised amenity phrases of each listing.
WITH a AS (SELECT id, CASE WHEN amenities IS NULL THEN NULL
       ELSE list_transform(string_split(amenities, ','),
                           lambda w: trim(lower(regexp_replace(w, '[^a-zA-Z0-9 -]', '', 'g')))) END AS amenities FROM listings)
SELECT id, amenities, len(amenities) AS n_amenities FROM a
