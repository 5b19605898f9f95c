-- Listings of each host over all cities.
SELECT host_id, count(*) AS n_listings FROM listings GROUP BY host_id
