-- Hosts, mean listings per host and the share of hosts with several listings.
WITH h AS (SELECT host_id, count(*) AS n FROM listings GROUP BY host_id)
SELECT count(*) AS n_hosts,
       sum(n)::DOUBLE / count(*) AS avg_listings,
       (count(*) FILTER (WHERE n > 1))::DOUBLE / count(*) AS multi_listing_share
FROM h
