-- Top 100 terms of all mapped listings pooled into one bag, scored against single listings.
WITH docs AS (
  SELECT id, CASE WHEN rtrim(replace(description, ',', ' ')) = '' AND description <> '' THEN []::VARCHAR[]
       ELSE list_transform(string_split(rtrim(replace(description, ',', ' ')), ' '),
                           lambda w: lower(regexp_replace(w, '[^a-zA-Z0-9 -]', '', 'g'))) END AS tokens
  FROM listings WHERE description IS NOT NULL
), mapped AS (
  SELECT m.neighbourhood AS key, d.tokens
  FROM docs d JOIN listing_neighbourhoods m ON d.id = m.id
  WHERE m.neighbourhood IS NOT NULL
), counts AS (
  SELECT term, count(*) AS n FROM (SELECT unnest(tokens) AS term FROM mapped) GROUP BY term
), vocab AS (
  SELECT count(*) AS vocab FROM counts
), dfreq AS (
  SELECT term, count(DISTINCT id) AS df FROM (SELECT id, unnest(tokens) AS term FROM docs) WHERE term <> '' GROUP BY term
), corpus AS (
  SELECT count(*) AS n_docs FROM listing_neighbourhoods WHERE neighbourhood IS NOT NULL
), scored AS (
  SELECT c.term, (c.n * corpus.n_docs)::DOUBLE / (vocab.vocab * d.df) AS score
  FROM counts c JOIN dfreq d USING (term), vocab, corpus
  WHERE c.term <> ''
), r AS (
  SELECT *, row_number() OVER (ORDER BY score DESC, term) AS rank FROM scored
)
SELECT rank, term, score FROM r WHERE rank <= 100
