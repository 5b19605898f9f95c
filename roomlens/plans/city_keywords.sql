-- Top 100 terms of each city, its descriptions pooled into one document.
WITH docs AS (
  SELECT id, city, CASE WHEN rtrim(replace(description, ',', ' ')) = '' AND description <> '' THEN []::VARCHAR[]
       ELSE list_transform(string_split(rtrim(replace(description, ',', ' ')), ' '),
                           lambda w: lower(regexp_replace(w, '[^a-zA-Z0-9 -]', '', 'g'))) END AS tokens
  FROM listings WHERE description IS NOT NULL
), bags AS (SELECT city AS key, tokens FROM docs WHERE city IS NOT NULL), bag_counts AS (
  SELECT key, term, count(*) AS n FROM (SELECT key, unnest(tokens) AS term FROM bags) GROUP BY key, term
), bag_vocab AS (
  SELECT key, count(*) AS vocab FROM bag_counts GROUP BY key
), bag_df AS (
  SELECT term, count(*) AS df FROM bag_counts WHERE term <> '' GROUP BY term
), bag_corpus AS (
  SELECT count(DISTINCT key) AS n_docs FROM bags
), scored AS (
  SELECT c.key, c.term, (c.n * bag_corpus.n_docs)::DOUBLE / (v.vocab * d.df) AS score
  FROM bag_counts c JOIN bag_vocab v USING (key) JOIN bag_df d USING (term), bag_corpus
  WHERE c.term <> ''
), r AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY score DESC, term) AS rank FROM scored
)
SELECT key AS city, rank, term, score FROM r WHERE rank <= 100
