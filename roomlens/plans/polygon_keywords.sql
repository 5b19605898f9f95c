-- Top 100 terms per polygon neighbourhood, each neighbourhood one document.
WITH parts AS (
  SELECT properties.neighbourhood AS neighbourhood,
         properties.neighbourhood_group AS neighbourhood_group,
         CASE geometry.type
           WHEN 'Polygon' THEN [json_transform(geometry.coordinates, '[[["DOUBLE"]]]')]
           WHEN 'MultiPolygon' THEN json_transform(geometry.coordinates, '[[[["DOUBLE"]]]]')
         END AS polys
  FROM neighbourhood_shapes
  WHERE geometry IS NOT NULL
), polygons AS (
  SELECT neighbourhood, neighbourhood_group, (i - 1)::INTEGER AS part, polys[i] AS raw_rings
  FROM parts, range(1, len(polys) + 1) AS t(i)
  WHERE polys IS NOT NULL AND polys[i] IS NOT NULL
), assigned AS (
  SELECT DISTINCT l.id, p.neighbourhood
  FROM listings l, polygons p
  WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL
    AND list_sum(list_transform(p.raw_rings, lambda r:
          list_sum(list_transform(range(1, len(r) + 1), lambda k:
            CASE WHEN (r[k][1] < l.longitude) <> (r[k % len(r) + 1][1] < l.longitude)
                  AND r[k][2] + (l.longitude - r[k][1]) * (r[k % len(r) + 1][2] - r[k][2])
                      / (r[k % len(r) + 1][1] - r[k][1]) < l.latitude
                 THEN 1 ELSE 0 END)))) % 2 = 1
), docs AS (
  SELECT id, CASE WHEN rtrim(replace(description, ',', ' ')) = '' AND description <> '' THEN []::VARCHAR[]
       ELSE list_transform(string_split(rtrim(replace(description, ',', ' ')), ' '),
                           lambda w: lower(regexp_replace(w, '[^a-zA-Z0-9 -]', '', 'g'))) END AS tokens
  FROM listings WHERE description IS NOT NULL
), bags AS (SELECT a.neighbourhood AS key, d.tokens FROM docs d JOIN assigned a USING (id)), bag_counts AS (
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
SELECT key AS neighbourhood, rank, term, score FROM r WHERE rank <= 100
