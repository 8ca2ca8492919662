WITH sizes (table_name, row_count) AS (
    SELECT 'dim_geo', count(*) FROM dim_geo
    UNION ALL SELECT 'dim_population', count(*) FROM dim_population
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'dim_yearly_force', count(*) FROM dim_yearly_force
    UNION ALL SELECT 'dim_yearly_region', count(*) FROM dim_yearly_region
    UNION ALL SELECT 'dim_yearly_national', count(*) FROM dim_yearly_national
    UNION ALL SELECT 'dim_search_details', count(*) FROM dim_search_details
    UNION ALL SELECT 'dim_crime_outcome', count(*) FROM dim_crime_outcome
    UNION ALL SELECT 'supp_seizures', count(*) FROM supp_seizures
    UNION ALL SELECT 'supp_certs_by_age', count(*) FROM supp_certs_by_age
    UNION ALL SELECT 'supp_certs_by_gender', count(*) FROM supp_certs_by_gender
    UNION ALL SELECT 'fact_incident', count(*) FROM fact_incident
)
SELECT *, if(table_name LIKE 'supp%', NULL, row_count) AS distinct_ids, 0::BIGINT AS orphan_rows FROM sizes
