-- Booked calendar nights of each known listing.
SELECT c.listing_id, l.city, count(*) AS nights
FROM calendar c JOIN listings l ON c.listing_id = l.id
WHERE c.available = 't'
GROUP BY c.listing_id, l.city
