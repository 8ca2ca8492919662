WITH edges AS (
    SELECT DISTINCT code, list_sort([[x1, y1], [x2, y2]]) AS edge FROM shape_edges WHERE layer = 'lsoa'
)
SELECT a.code AS lsoa_a, b.code AS lsoa_b, count(*) AS shared_edges
FROM edges a JOIN edges b ON a.edge = b.edge AND a.code < b.code
GROUP BY ALL
