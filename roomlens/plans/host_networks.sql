-- Hosts reached from each host over listings with the same description.
WITH RECURSIVE texts AS (
  SELECT DISTINCT host_id, description FROM listings WHERE regexp_matches(description, '[\p{L}\p{Nd}]')
), links AS (
  SELECT DISTINCT a.host_id AS a, b.host_id AS b FROM texts a JOIN texts b USING (description)
), reached AS (
  SELECT DISTINCT host_id AS host, host_id AS other FROM listings
  UNION
  SELECT r.host, l.b FROM reached r JOIN links l ON l.a = r.other
), networks AS (
  SELECT host AS host_id, min(other) AS network_id, count(*) AS n_hosts FROM reached GROUP BY host
), sizes AS (
  SELECT n.network_id, count(*) AS n_listings FROM listings l JOIN networks n USING (host_id) GROUP BY n.network_id
)
SELECT host_id, network_id, n_hosts, n_listings FROM networks JOIN sizes USING (network_id)
