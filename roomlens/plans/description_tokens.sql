-- Word tokens of every described listing.
WITH docs AS (
  SELECT id, CASE WHEN rtrim(replace(description, ',', ' ')) = '' AND description <> '' THEN []::VARCHAR[]
       ELSE list_transform(string_split(rtrim(replace(description, ',', ' ')), ' '),
                           lambda w: lower(regexp_replace(w, '[^a-zA-Z0-9 -]', '', 'g'))) END AS tokens
  FROM listings WHERE description IS NOT NULL
)
SELECT id, tokens, len(tokens) AS n_tokens FROM docs
