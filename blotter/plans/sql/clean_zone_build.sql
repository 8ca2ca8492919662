SELECT 'force_boundaries' AS table_name, count(*) AS row_count FROM force_boundaries
UNION ALL SELECT 'lsoa_boundaries', count(*) FROM lsoa_boundaries
UNION ALL SELECT 'clean_street', count(*) FROM clean_street
UNION ALL SELECT 'clean_searches', count(*) FROM clean_searches
UNION ALL SELECT 'clean_outcomes', count(*) FROM clean_outcomes
UNION ALL SELECT 'located_street', count(*) FROM located_street
UNION ALL SELECT 'located_searches', count(*) FROM located_searches
UNION ALL SELECT 'area_hierarchy', count(*) FROM area_hierarchy
UNION ALL SELECT 'firearm_certificates', count(*) FROM firearm_certificates
UNION ALL SELECT 'shotgun_certificates', count(*) FROM shotgun_certificates
UNION ALL SELECT 'firearm_dealers', count(*) FROM firearm_dealers
UNION ALL SELECT 'certificate_holders', count(*) FROM certificate_holders
UNION ALL SELECT 'firearm_by_injury', count(*) FROM firearm_by_injury
UNION ALL SELECT 'firearm_by_location', count(*) FROM firearm_by_location
UNION ALL SELECT 'firearm_by_offence', count(*) FROM firearm_by_offence
UNION ALL SELECT 'firearm_by_force', count(*) FROM firearm_by_force
UNION ALL SELECT 'knife_by_quarter', count(*) FROM knife_by_quarter
UNION ALL SELECT 'knife_by_offence', count(*) FROM knife_by_offence
UNION ALL SELECT 'knife_by_force', count(*) FROM knife_by_force
UNION ALL SELECT 'taser_use', count(*) FROM taser_use
UNION ALL SELECT 'drug_deaths', count(*) FROM drug_deaths
UNION ALL SELECT 'drug_seizures', count(*) FROM drug_seizures
UNION ALL SELECT 'seizures_by_drug', count(*) FROM seizures_by_drug
UNION ALL SELECT 'drug_admissions', count(*) FROM drug_admissions
UNION ALL SELECT 'drug_admissions_wide', count(*) FROM drug_admissions_wide
UNION ALL SELECT 'drug_survey', count(*) FROM drug_survey
UNION ALL SELECT 'drug_survey_wide', count(*) FROM drug_survey_wide
UNION ALL SELECT 'deprivation_ranks_england', count(*) FROM deprivation_ranks_england
UNION ALL SELECT 'deprivation_ranks_wales', count(*) FROM deprivation_ranks_wales
UNION ALL SELECT 'lsoa_population', count(*) FROM lsoa_population
