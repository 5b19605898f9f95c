-- Exact distinct non-NULL values of every listings column, price in whole dollars.
WITH l AS (SELECT * REPLACE (TRY_CAST(NULLIF(replace(regexp_extract(price, '^\$([0-9,]*)', 1), ',', ''), '') AS INTEGER) AS price) FROM listings),
wide AS (SELECT count(DISTINCT COLUMNS(*)) FROM l)
SELECT column_name, n_distinct::BIGINT AS n_distinct
FROM (UNPIVOT wide ON COLUMNS(*) INTO NAME column_name VALUE n_distinct)
