-- Stored and delivered street rows, and whether each survives the merge.
WITH both_sides AS (
    SELECT *, string_split(source_file, '/')[1] AS archive, string_split(source_file, '/')[-1] AS file_name
    FROM (SELECT *, false AS delivered FROM street_crimes
          UNION ALL BY NAME
          SELECT *, true AS delivered FROM delivered_street)
)
SELECT *, rank() OVER (PARTITION BY file_name ORDER BY archive DESC, delivered DESC) = 1 AS survives
FROM both_sides
