-- Per city: listings, mean price, mean review rate, estimated nights and revenue.
WITH l AS (
  SELECT city, TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price, reviews_per_month AS rpm FROM listings
)
SELECT city,
       count(*) AS n_listings,
       floor(sum(price)::DOUBLE / count(price) + 0.5)::BIGINT AS avg_price,
       sum(rpm)::DOUBLE / count(rpm) AS avg_reviews_per_month,
       floor(sum(coalesce(rpm, 0))::DOUBLE / 0.7 * 12 + 0.5)::BIGINT AS nights_per_year,
       sum(coalesce(rpm, 0) * price)::DOUBLE / 0.7 * 12 AS revenue_per_year
FROM l GROUP BY city
