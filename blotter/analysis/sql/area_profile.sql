WITH members AS (
    SELECT lsoa_code, lsoa_sq_km, year, unnest(['region', 'force', 'lsoa']) AS level,
           unnest([region_code, force_code, lsoa_code]) AS area_code
    FROM dim_geo, (SELECT DISTINCT year FROM fact_incident WHERE year IS NOT NULL)
), areas AS (
    SELECT level, area_code, year, coalesce(sum(facts), 0)::BIGINT AS incidents, sum(population) AS population,
           sum(lsoa_sq_km) AS area_sq_km
    FROM members
    LEFT JOIN (SELECT lsoa_code, year, count(*) AS facts FROM fact_incident GROUP BY ALL) USING (lsoa_code, year)
    LEFT JOIN dim_population USING (lsoa_code, year)
    WHERE area_code IS NOT NULL
    GROUP BY level, area_code, year
)
SELECT *, 1000 * incidents / nullif(population, 0) AS per_1000_people, incidents / nullif(area_sq_km, 0) AS per_sq_km
FROM areas
