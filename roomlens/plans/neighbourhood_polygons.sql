-- One row per polygon of each shape, rings as (lat, lon) structs.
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
)
SELECT neighbourhood, neighbourhood_group, part,
       list_transform(raw_rings, lambda r: list_transform(r, lambda p: {'lat': p[2], 'lon': p[1]})) AS rings
FROM polygons
