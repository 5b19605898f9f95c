-- The 100 best terms of each listing by score, ties by term.
WITH docs AS (
  SELECT id, CASE WHEN rtrim(replace(description, ',', ' ')) = '' AND description <> '' THEN []::VARCHAR[]
       ELSE list_transform(string_split(rtrim(replace(description, ',', ' ')), ' '),
                           lambda w: lower(regexp_replace(w, '[^a-zA-Z0-9 -]', '', 'g'))) END AS tokens
  FROM listings WHERE description IS NOT NULL
), terms AS (
  SELECT id, unnest(tokens) AS term FROM docs
), counts AS (
  SELECT id, term, count(*) AS n FROM terms GROUP BY id, term
), vocab AS (
  SELECT id, count(*) AS vocab FROM counts GROUP BY id
), dfreq AS (
  SELECT term, count(DISTINCT id) AS df FROM terms WHERE term <> '' GROUP BY term
), corpus AS (
  SELECT count(*) AS n_docs FROM docs
), scores AS (
  SELECT c.id, c.term, (c.n * corpus.n_docs)::DOUBLE / (v.vocab * d.df) AS score
  FROM counts c JOIN vocab v USING (id) JOIN dfreq d USING (term), corpus
  WHERE c.term <> ''
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, term) AS rank FROM scores
)
SELECT id, rank, term, score FROM r WHERE rank <= 100
