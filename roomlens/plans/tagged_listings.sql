-- Listings with their mapped neighbourhood; unmapped listings drop out.
SELECT l.id, m.neighbourhood, l.city, l.description
FROM listings l JOIN listing_neighbourhoods m ON l.id = m.id
WHERE m.neighbourhood IS NOT NULL
