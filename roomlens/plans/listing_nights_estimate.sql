-- Estimated booked nights and revenue per year of each listing.
WITH l AS (SELECT id, city, TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price, reviews_per_month AS rpm FROM listings)
SELECT id, city, price,
       coalesce(rpm, 0)::DOUBLE / 0.7 * 12 AS nights_per_year,
       coalesce(rpm, 0)::DOUBLE / 0.7 * 12 * price AS revenue_per_year
FROM l
