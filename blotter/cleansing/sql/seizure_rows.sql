-- The rows of both seizure sheets that name a force.
WITH cleansed AS (
    SELECT *, lower(trim(regexp_replace(label, '[[:digit:][:punct:]]', '', 'g'), ' ')) AS name FROM sheet_data
    WHERE sheet IN ('seizures_year', 'seizures_drug')
)
SELECT sheet, release_id, row_no, name, figure, pfa16cd AS force_code, pfa16nm AS force_name
FROM cleansed JOIN force_shapes ON lower(pfa16nm) = CASE
    WHEN name LIKE '%london%' THEN 'city of london' WHEN name LIKE '%dyfed%' THEN 'dyfed-powys'
    ELSE replace(name, '  ', ' and ') END
WHERE NOT regexp_matches(name, '^wales$|region|total')
