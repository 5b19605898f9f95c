-- Declared neighbourhoods that no containing polygon bears.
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
), declared AS (
  SELECT DISTINCT m.id, m.neighbourhood AS mapped_neighbourhood
  FROM listing_neighbourhoods m JOIN listings l ON m.id = l.id
  WHERE m.neighbourhood IS NOT NULL
)
SELECT d.id, d.mapped_neighbourhood,
       (SELECT min(a.neighbourhood) FROM assigned a WHERE a.id = d.id) AS polygon_neighbourhood
FROM declared d
WHERE NOT EXISTS (SELECT 1 FROM assigned a WHERE a.id = d.id AND a.neighbourhood = d.mapped_neighbourhood)
