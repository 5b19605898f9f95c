-- Top 100 review terms of each city's score bands, each band one document of its city.
WITH bags AS (
  SELECT l.city, (l.review_scores_rating // 10 * 10)::INTEGER AS score_band, CASE WHEN rtrim(replace(r.comments, ',', ' ')) = '' AND r.comments <> '' THEN []::VARCHAR[]
       ELSE list_transform(string_split(rtrim(replace(r.comments, ',', ' ')), ' '),
                           lambda w: lower(regexp_replace(w, '[^a-zA-Z0-9 -]', '', 'g'))) END AS tokens
  FROM reviews r JOIN listings l ON l.id = r.listing_id
  WHERE r.comments IS NOT NULL AND l.city IS NOT NULL AND l.review_scores_rating IS NOT NULL
), corpora AS (
  SELECT city, count(DISTINCT score_band) AS n_docs FROM bags GROUP BY city
), counts AS (
  SELECT city, score_band, term, count(*) AS n
  FROM (SELECT city, score_band, unnest(tokens) AS term FROM bags) GROUP BY ALL
), vocabs AS (
  SELECT city, score_band, count(*) AS vocab FROM counts GROUP BY ALL
), frequencies AS (
  SELECT city, term, count(*) AS df FROM counts GROUP BY ALL
), scored AS (
  SELECT city, score_band, term, (n * n_docs)::DOUBLE / (vocab * df) AS score
  FROM counts JOIN vocabs USING (city, score_band) JOIN frequencies USING (city, term) JOIN corpora USING (city)
  WHERE term <> ''
), ranked AS (
  SELECT city, score_band, row_number() OVER (PARTITION BY city, score_band ORDER BY score DESC, term) AS rank,
         term, score
  FROM scored
)
SELECT * FROM ranked WHERE rank <= 100
