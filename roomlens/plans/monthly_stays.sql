-- Stays, guests and first-time guests per city and month, against the same month a year before.
WITH stays AS (
  SELECT DISTINCT r.id, r.reviewer_id, date_trunc('month', r.date)::DATE AS month, l.city
  FROM reviews r JOIN listings l ON l.id = r.listing_id
), firsts AS (
  SELECT city, reviewer_id, min(month) AS month FROM stays GROUP BY city, reviewer_id
), months AS (
  SELECT city, month, count(*) AS stays, count(DISTINCT reviewer_id) AS guests FROM stays GROUP BY city, month
), newcomers AS (
  SELECT city, month, count(*) AS new_guests FROM firsts GROUP BY city, month
)
SELECT m.city, m.month, m.stays, m.guests, coalesce(n.new_guests, 0) AS new_guests,
       coalesce(y.stays, 0) AS stays_year_before, m.stays / y.stays - 1 AS growth
FROM months m
LEFT JOIN newcomers n ON n.city IS NOT DISTINCT FROM m.city AND n.month = m.month
LEFT JOIN months y ON y.city IS NOT DISTINCT FROM m.city AND y.month + INTERVAL 12 MONTH = m.month
