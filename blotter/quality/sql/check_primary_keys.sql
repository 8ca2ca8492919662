WITH all_keys (table_name, key_code, key_year) AS (
    SELECT 'population_sheets', area_code, sheet_year FROM population_sheets
    UNION ALL SELECT 'street_crimes', crime_id, NULL FROM street_crimes
    UNION ALL SELECT 'lsoa_shapes', lsoa11cd, NULL FROM lsoa_shapes
    UNION ALL SELECT 'england_deprivation', lsoa_code, NULL FROM england_deprivation
    UNION ALL SELECT 'wales_deprivation', left(trim(f1, ' '), 9), NULL FROM wales_deprivation
)
SELECT *, if(key_code IS NULL, 'null', 'repeated') AS problem, count(*) AS row_count
FROM all_keys
GROUP BY ALL
HAVING key_code IS NULL OR count(*) > 1
