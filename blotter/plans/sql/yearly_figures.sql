-- The three yearly dimensions with one row per member and measure.
WITH by_force AS (
    SELECT year, force_code AS area_code, COLUMNS(* EXCLUDE (year, force_code, force_name))::DOUBLE FROM dim_yearly_force
), by_region AS (
    SELECT year, region_code AS area_code, COLUMNS(* EXCLUDE (year, region_code, region_name))::DOUBLE
    FROM dim_yearly_region
), by_nation AS (
    SELECT year, NULL::VARCHAR AS area_code, COLUMNS(* EXCLUDE (year))::DOUBLE FROM dim_yearly_national
)
SELECT 'dim_yearly_force' AS table_name, *
FROM by_force UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (year, area_code))))
UNION ALL
SELECT 'dim_yearly_region', *
FROM by_region UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (year, area_code))))
UNION ALL
SELECT 'dim_yearly_national', *
FROM by_nation UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (year, area_code))))
