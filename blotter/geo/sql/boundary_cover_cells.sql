WITH boxes AS (
    SELECT layer, code,
           generate_series(floor(min(x1) * cells)::BIGINT, floor(max(x1) * cells)::BIGINT) AS xs,
           generate_series(floor(min(y1) * cells)::BIGINT, floor(max(y1) * cells)::BIGINT) AS ys
    FROM (SELECT *, if(layer = 'force', 8, 128) AS cells FROM shape_edges WHERE ring_no = 0)
    GROUP BY layer, code, polygon_no, cells
), cover AS (
    SELECT DISTINCT layer, code, cell_x, unnest(ys) AS cell_y FROM (SELECT *, unnest(xs) AS cell_x FROM boxes)
)
SELECT *, count(*) OVER (PARTITION BY layer, cell_x, cell_y) AS shapes_in_cell FROM cover
