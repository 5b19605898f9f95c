-- Distinct stored cities and room types, NULL included, with their number.
WITH v AS (
  SELECT DISTINCT 'city' AS column_name, city AS value FROM listings
  UNION ALL
  SELECT DISTINCT 'room_type' AS column_name, room_type AS value FROM listings
)
SELECT column_name, value, count(*) OVER (PARTITION BY column_name) AS n_values FROM v
