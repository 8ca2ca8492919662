WITH periods AS (
    SELECT *, regexp_extract(header, '^(\d{4}/\d\d|Apr ''\d\d to Mar ''\d\d)') AS fiscal,
           regexp_extract(header, '^(Jan|Jul)\d\d *- *(Jun|Dec)\d\d$') AS half
    FROM sheet_cells
)
SELECT release_id, sheet, row_no, label, header, if(fiscal <> '', 'fiscal', 'half') AS period_kind,
       2000 + right(fiscal || half, 2)::INT AS year, figure
FROM periods
WHERE fiscal || half <> ''
