WITH directions AS (
    SELECT layer, code, polygon_no, ring_no, fsum(x1 * y2 - x2 * y1) * if(ring_no = 0, 1, -1) < 0 AS was_reversed
    FROM shape_edges
    GROUP BY layer, code, polygon_no, ring_no
)
SELECT layer, code, polygon_no, ring_no, len(points)::INT AS vertices, was_reversed,
       points[if(was_reversed, -2, 2)][1] AS second_lon, points[if(was_reversed, -2, 2)][2] AS second_lat
FROM shape_rings JOIN directions USING (layer, code, polygon_no, ring_no)
