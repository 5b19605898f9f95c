-- Top 100 terms of requested listings and their neighbourhoods, against all listings.
WITH docs AS (
  SELECT id, CASE WHEN rtrim(replace(description, ',', ' ')) = '' AND description <> '' THEN []::VARCHAR[]
       ELSE list_transform(string_split(rtrim(replace(description, ',', ' ')), ' '),
                           lambda w: lower(regexp_replace(w, '[^a-zA-Z0-9 -]', '', 'g'))) END AS tokens
  FROM listings WHERE description IS NOT NULL
), asked AS (
  SELECT DISTINCT neighbourhood FROM listing_neighbourhoods
  WHERE neighbourhood IS NOT NULL AND id IN (SELECT anchor_id FROM alternative_requests)
), bags AS (
  SELECT 'listing' AS kind, id::VARCHAR AS target, tokens FROM docs
  WHERE id IN (SELECT anchor_id FROM alternative_requests)
  UNION ALL
  SELECT 'neighbourhood', m.neighbourhood, d.tokens
  FROM docs d JOIN listing_neighbourhoods m ON d.id = m.id JOIN asked a ON a.neighbourhood = m.neighbourhood
), counts AS (
  SELECT kind, target, term, count(*) AS n FROM (SELECT kind, target, unnest(tokens) AS term FROM bags) GROUP BY ALL
), vocabs AS (
  SELECT kind, target, count(*) AS vocab FROM counts GROUP BY ALL
), frequencies AS (
  SELECT term, count(DISTINCT id) AS df FROM (SELECT id, unnest(tokens) AS term FROM docs) GROUP BY term
), scored AS (
  SELECT kind, target, term, (n * (SELECT count(*) FROM docs))::DOUBLE / (vocab * df) AS score
  FROM counts JOIN vocabs USING (kind, target) JOIN frequencies USING (term) WHERE term <> ''
), ranked AS (
  SELECT kind, target, row_number() OVER (PARTITION BY kind, target ORDER BY score DESC, term) AS rank, term, score
  FROM scored
)
SELECT * FROM ranked WHERE rank <= 100
