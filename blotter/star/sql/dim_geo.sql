WITH both_countries AS (
    SELECT 'England' AS rank_domain, lsoa_code, multiple_rank, income_rank, employment_rank, education_rank, health_rank,
           crime_rank, housing_services_rank, environment_rank
    FROM deprivation_ranks_england
    UNION ALL
    SELECT 'Wales', lsoa_code, multiple_rank, income_rank, employment_rank, education_rank, health_rank,
           crime_rank, housing_rank, environment_rank
    FROM deprivation_ranks_wales ANTI JOIN deprivation_ranks_england USING (lsoa_code)
), ranks AS (
    SELECT lsoa_code, rank_domain, trunc(min(COLUMNS('.*_rank$')))::BIGINT AS "\0" FROM both_countries GROUP BY ALL
)
SELECT h.*, l.area_sq_km AS lsoa_sq_km, f.area_sq_km AS force_sq_km, ranks.* EXCLUDE (lsoa_code)
FROM area_hierarchy h
JOIN lsoa_boundaries l USING (lsoa_code) JOIN force_boundaries f USING (force_code) JOIN ranks USING (lsoa_code)
