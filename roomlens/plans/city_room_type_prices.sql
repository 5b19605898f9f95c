-- Mean whole-dollar price per city and room type, rounded half up.
WITH l AS (SELECT city, room_type, TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price FROM listings)
SELECT city, room_type, count(*) AS n_priced,
       floor(sum(price)::DOUBLE / count(*) + 0.5)::BIGINT AS avg_price
FROM l WHERE price IS NOT NULL GROUP BY city, room_type
