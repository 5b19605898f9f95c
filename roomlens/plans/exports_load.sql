-- Listings as stored, but for the price in whole dollars.
SELECT * REPLACE (
  TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price)
FROM listings
