SELECT level, area_code, to_geo.region_code, year, to_crime_outcome.crime_class,
       count(*) AS incidents, count(*) FILTER (to_crime_outcome.outcome_flag) AS actioned
FROM (SELECT *, unnest(['region', 'force', 'lsoa']) AS level,
             unnest([to_geo.region_code, to_geo.force_code, to_geo.lsoa_code]) AS area_code
      FROM fact_members WHERE to_geo.lsoa_code IS NOT NULL)
GROUP BY ALL
