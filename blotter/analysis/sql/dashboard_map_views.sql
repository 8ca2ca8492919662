WITH places AS (
    SELECT lsoa_code, region_code, unnest(['region', 'force', 'lsoa']) AS level,
           unnest([region_code, force_code, lsoa_code]) AS area_code
    FROM dim_geo
), counted AS (
    SELECT level, year, p.region_code, crime_class, area_code, count(*) AS incidents
    FROM fact_incident JOIN places p USING (lsoa_code)
    WHERE area_code IS NOT NULL
    GROUP BY level, area_code, CUBE (year, p.region_code, crime_class)
    HAVING grouping(year) = (year IS NULL)::INT AND grouping(p.region_code) = (p.region_code IS NULL)::INT
       AND grouping(crime_class) = (crime_class IS NULL)::INT
), peopled AS (
    SELECT *, (SELECT sum(population) FROM places p JOIN dim_population d USING (lsoa_code)
               WHERE p.level = c.level AND p.area_code = c.area_code AND d.year = c.year
                 AND (c.region_code IS NULL OR p.region_code = c.region_code)) AS population
    FROM counted c
)
SELECT *, 1000 * incidents / nullif(population, 0) AS per_1000_people,
       avg(incidents) OVER (PARTITION BY level, year, region_code, crime_class) AS threshold,
       incidents > threshold AS shown
FROM peopled
