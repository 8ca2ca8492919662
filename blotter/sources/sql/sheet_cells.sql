-- One row per data row and distinct header of its sheet.
WITH headers AS (
    SELECT release_id, sheet, header, min(position) AS position
    FROM (SELECT release_id, sheet, unnest(cells) AS header, generate_subscripts(cells, 1) AS position
          FROM sheet_rows WHERE row_no = 0)
    WHERE header IS NOT NULL
    GROUP BY ALL
)
SELECT release_id, sheet, row_no, cells[1] AS label, header, cells[position] AS cell,
       CASE WHEN regexp_full_match(cell, ' *[+-]?\d{1,15}(\.\d+)? *') THEN cell::DOUBLE END AS figure
FROM sheet_rows JOIN headers USING (release_id, sheet)
WHERE row_no > 0
