SELECT sheet_year AS year, area_code AS lsoa_code, area_name AS lsoa_name, if(isfinite(people), people, NULL) AS population
FROM (SELECT *, if(sheet_year = 2011, people_per_sq_km * area_sq_km, mid_year_population) AS people FROM population_sheets)
