SELECT year, lsoa_code, min(lsoa_name) AS lsoa_name, max(population) AS population
FROM lsoa_population
WHERE lsoa_code IS NOT NULL
GROUP BY year, lsoa_code
