-- Each fact with the whole row, or null, that it links to in each dimension.
SELECT i.source, i.year,
       if(d.year IS NULL, NULL, d) AS to_date, if(g.lsoa_code IS NULL, NULL, g) AS to_geo,
       if(c.outcome_flag IS NULL, NULL, c) AS to_crime_outcome, s AS to_search_details,
       if(f.year IS NULL, NULL, f) AS to_yearly_force, if(r.year IS NULL, NULL, r) AS to_yearly_region,
       if(n.year IS NULL, NULL, n) AS to_yearly_national, if(p.year IS NULL, NULL, p) AS to_population
FROM detailed_incidents i
LEFT JOIN dim_date d ON d.year = i.year AND d.month = i.month
LEFT JOIN dim_geo g ON g.lsoa_code = i.lsoa_code
LEFT JOIN dim_crime_outcome c ON c.crime_class IS NOT DISTINCT FROM i.crime_class AND c.outcome_flag = i.outcome_flag
LEFT JOIN dim_search_details s
       ON lower(s.search_type) IS NOT DISTINCT FROM lower(rtrim(i.search_type, ' '))
      AND lower(s.gender) IS NOT DISTINCT FROM lower(rtrim(i.gender, ' '))
      AND lower(s.age_range) IS NOT DISTINCT FROM lower(rtrim(i.age_range, ' '))
      AND lower(s.legislation) IS NOT DISTINCT FROM lower(rtrim(i.legislation, ' '))
LEFT JOIN dim_yearly_force f ON f.year = i.year AND f.force_code = g.force_code
LEFT JOIN dim_yearly_region r ON r.year = i.year AND r.region_code = g.region_code
LEFT JOIN dim_yearly_national n ON n.year = i.year
LEFT JOIN dim_population p ON p.year = i.year AND p.lsoa_code = i.lsoa_code
