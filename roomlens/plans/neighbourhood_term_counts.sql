-- Pooled token counts of each mapped neighbourhood, the empty token included.
WITH docs AS (
  SELECT id, CASE WHEN rtrim(replace(description, ',', ' ')) = '' AND description <> '' THEN []::VARCHAR[]
       ELSE list_transform(string_split(rtrim(replace(description, ',', ' ')), ' '),
                           lambda w: lower(regexp_replace(w, '[^a-zA-Z0-9 -]', '', 'g'))) END AS tokens
  FROM listings WHERE description IS NOT NULL
), mapped AS (
  SELECT m.neighbourhood AS key, d.tokens
  FROM docs d JOIN listing_neighbourhoods m ON d.id = m.id
  WHERE m.neighbourhood IS NOT NULL
)
SELECT key AS neighbourhood, term, count(*) AS n
FROM (SELECT key, unnest(tokens) AS term FROM mapped)
GROUP BY key, term
