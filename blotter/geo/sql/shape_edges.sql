SELECT layer, code, name, polygon_no, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (SELECT * EXCLUDE (points), unnest(points[:-2]) AS a, unnest(points[2:]) AS b FROM shape_rings)
