-- The cleaned, closed rings of the one usable shape of each code, in the direction in which they were written.
WITH texts AS (
    SELECT 'force' AS layer, pfa16cd AS code, pfa16nm AS name, replace(wkt, '"', '') AS wkt FROM force_shapes
    UNION
    SELECT 'lsoa', lsoa11cd, lsoa11nm, replace(wkt, '"', '') FROM lsoa_shapes
), outlines AS (
    SELECT *, row_number() OVER (PARTITION BY layer, code ORDER BY wkt, name) AS shape_no,
           regexp_replace(regexp_replace(upper(wkt), '-?[\d.]+\s+-?[\d.]+', 'v', 'g'), '\s', '', 'g')
               .regexp_replace('\(v(,v)*\)', 'r', 'g').regexp_replace('\(r(,r)*\)', 'p', 'g') AS outline
    FROM texts
), polygons AS (
    SELECT layer, code, name, shape_no, unnest(parts) AS polygon, generate_subscripts(parts, 1) - 1 AS polygon_no
    FROM (SELECT *, regexp_extract_all(wkt, '\(\s*\([^()]*\)(\s*,\s*\([^()]*\))*\s*\)') AS parts FROM outlines)
    WHERE regexp_full_match(outline, 'POLYGONp|MULTIPOLYGON\(p(,p)*\)')
), ring_texts AS (
    SELECT * EXCLUDE (polygon, parts), unnest(parts) AS ring, generate_subscripts(parts, 1) - 1 AS ring_no
    FROM (SELECT *, regexp_extract_all(polygon, '\(([^()]*)\)', 1) AS parts FROM polygons)
), vertices AS (
    SELECT * EXCLUDE (ring, pairs), generate_subscripts(pairs || pairs[1:1], 1) AS position,
           regexp_extract_all(unnest(pairs || pairs[1:1]), '\S+')::DOUBLE[] AS vertex
    FROM (SELECT *, string_split(ring, ',') AS pairs FROM ring_texts)
), rings AS (
    SELECT * EXCLUDE (position, vertex), list(vertex ORDER BY position) AS points, count(DISTINCT vertex) AS corners
    FROM (SELECT * FROM vertices
          QUALIFY vertex IS DISTINCT FROM
              lag(vertex) OVER (PARTITION BY layer, code, shape_no, polygon_no, ring_no ORDER BY position))
    GROUP BY ALL
), sound AS (
    SELECT * FROM rings WHERE corners >= 3
    QUALIFY min(ring_no) OVER (PARTITION BY layer, code, shape_no, polygon_no) = 0
)
SELECT layer, code, name, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no, points
FROM sound
QUALIFY shape_no = min(shape_no) OVER (PARTITION BY layer, code)
