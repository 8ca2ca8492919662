-- Simpson's rule along each edge, over the series for the WGS84 area between the equator and a parallel.
WITH samples AS (
    SELECT *, sin(radians(unnest([y1, (y1 + y2) / 2, y2]))) AS s, unnest([1, 4, 1]) / 6 AS weight,
           0.0066943799901413165::DOUBLE AS e2
    FROM shape_edges
), rings AS (
    SELECT layer, code, name, polygon_no, ring_no,
           abs(fsum(radians(x2 - x1) * weight * 6378.137::DOUBLE ^ 2 * (1 - e2)
               * list_sum([(k + 1) / (2 * k + 1) * e2 ^ k * s ^ (2 * k + 1) FOR k IN range(7)]))) AS area
    FROM samples
    GROUP BY ALL
)
SELECT layer, code, name, count(*) FILTER (ring_no = 0)::INT AS polygons, count(*) FILTER (ring_no > 0)::INT AS holes,
       sum(if(ring_no = 0, area, -area)) AS area
FROM rings
GROUP BY layer, code, name
