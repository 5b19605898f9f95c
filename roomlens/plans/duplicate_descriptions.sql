-- Description texts held by two or more listings, ids ascending.
SELECT description, count(*) AS n_listings, list_sort(list(id)) AS ids
FROM listings
WHERE description IS NOT NULL AND description <> ''
GROUP BY description
HAVING count(*) >= 2
