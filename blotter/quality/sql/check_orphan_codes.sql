WITH known (parent, lsoa_code) AS (
    SELECT 'boundaries', lsoa_code FROM lsoa_boundaries
    UNION SELECT 'lookup', lsoa11cd FROM area_lookup
    UNION SELECT 'population', area_code FROM population_sheets
    UNION SELECT 'deprivation', lsoa_code FROM deprivation_ranks_england
    UNION SELECT 'deprivation', lsoa_code FROM deprivation_ranks_wales
), needed AS (
    SELECT unnest(['boundaries', 'lookup', 'population', 'deprivation']) AS parent, lsoa_code FROM clean_street
)
SELECT parent, lsoa_code, count(*) AS crimes
FROM needed ANTI JOIN known USING (parent, lsoa_code)
WHERE lsoa_code IS NOT NULL
GROUP BY ALL
