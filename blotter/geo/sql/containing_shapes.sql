-- Every incident point against every edge at its latitude: plain ray casting, without a grid.
WITH points AS (
    SELECT longitude, latitude FROM clean_street UNION SELECT longitude, latitude FROM clean_searches
), tests AS (
    SELECT *, (x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
               AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2) AS on_edge,
           (y1 > latitude) <> (y2 > latitude) AND longitude < x1 + (latitude - y1) / (y2 - y1) * (x2 - x1) AS crossed
    FROM points JOIN shape_edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
)
SELECT longitude, latitude, layer, code, name
FROM tests
GROUP BY ALL
HAVING bool_or(on_edge) OR count(*) FILTER (crossed) % 2 = 1
