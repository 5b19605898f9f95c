-- The three hosts with most listings in each city.
WITH c AS (
  SELECT city, host_id, count(*) AS n_listings, min(host_name) AS host_name
  FROM listings GROUP BY city, host_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY n_listings DESC, host_id) AS rank FROM c
)
SELECT city, rank, host_id, host_name, n_listings FROM r WHERE rank <= 3
