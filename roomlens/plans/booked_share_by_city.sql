-- Per city: flagged calendar rows, booked rows and their share.
SELECT l.city,
       count(*) AS n_rows,
       count(*) FILTER (WHERE c.available = 't') AS booked_rows,
       (count(*) FILTER (WHERE c.available = 't'))::DOUBLE / count(*) AS booked_share
FROM calendar c JOIN listings l ON c.listing_id = l.id
WHERE c.available IS NOT NULL
GROUP BY l.city
