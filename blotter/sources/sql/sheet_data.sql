-- One row per data row, with its cells and its numbers by header.
SELECT release_id, sheet, row_no, cells[1] AS label, cell, figure, whole
FROM sheet_rows LEFT JOIN (
    SELECT release_id, sheet, row_no, map(list(header), list(cell)) AS cell, map(list(header), list(figure)) AS figure,
           map(list(header), list(trunc(figure)::BIGINT)) AS whole
    FROM sheet_cells GROUP BY release_id, sheet, row_no
) USING (release_id, sheet, row_no)
WHERE row_no > 0
