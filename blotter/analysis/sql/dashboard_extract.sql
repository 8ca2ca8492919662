SELECT source, year, to_date.month, to_date.season,
       to_geo.region_code, to_geo.force_name, to_geo.lsoa_code, to_geo.rank_domain, to_geo.multiple_rank,
       to_crime_outcome.crime_class, to_crime_outcome.outcome_flag, to_search_details.gender, to_search_details.age_range,
       to_yearly_force.seizures, to_yearly_force.taser_incidents, to_yearly_region.any_drug_pct,
       to_yearly_national.gun_offence_homicide, to_population.population
FROM fact_members
WHERE to_geo.lsoa_code IS NOT NULL AND to_date.month IS NOT NULL
