SELECT year, crime_class, lsoa_code, count(*) AS incidents,
       avg(count(*)) OVER (PARTITION BY year, crime_class) AS threshold,
       rank() OVER (PARTITION BY year, crime_class ORDER BY count(*) DESC) AS hotspot_rank
FROM fact_incident
WHERE year IS NOT NULL AND crime_class IS NOT NULL AND lsoa_code IS NOT NULL
GROUP BY year, crime_class, lsoa_code
QUALIFY incidents > threshold
