SELECT source, year, to_date.month, to_geo.lsoa_code, to_crime_outcome.crime_class, to_crime_outcome.outcome_flag,
       to_search_details.search_type, to_search_details.gender, to_search_details.age_range, to_search_details.legislation,
       to_yearly_force.force_code, to_yearly_region.region_code, to_yearly_national.year AS national_year,
       to_population.population
FROM fact_members
