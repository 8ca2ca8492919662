WITH renamed AS (
    SELECT left(trim(f1, ' '), 9) AS lsoa_code, wimd AS multiple_rank, income AS income_rank, employment AS employment_rank,
           education AS education_rank, health AS health_rank, community_safety AS crime_rank, housing AS housing_rank,
           access_to_services AS services_rank, physical_environment AS environment_rank
    FROM wales_deprivation
    WHERE f1 IS NOT NULL
)
SELECT lsoa_code, if(isfinite(COLUMNS('.*_rank')), COLUMNS('.*_rank'), NULL) AS "\0" FROM renamed
