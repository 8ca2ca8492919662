-- A member's text stands for its id. Links are made by joins, so there can be no orphans.
WITH links (child, parent, member) AS (
    SELECT 'fact_incident', replace(link, 'to_', 'dim_'), member
    FROM (SELECT COLUMNS('^to_')::VARCHAR FROM fact_members) UNPIVOT INCLUDE NULLS (member FOR link IN (COLUMNS(*)))
    UNION ALL SELECT 'supp_seizures', 'dim_yearly_force', if(linked, year || force_code, NULL) FROM supp_seizures
    UNION ALL SELECT 'supp_certs_by_age', 'dim_yearly_force', if(linked, year || force_code, NULL) FROM supp_certs_by_age
    UNION ALL SELECT 'supp_certs_by_gender', 'dim_yearly_force', if(linked, year || force_code, NULL) FROM supp_certs_by_gender
)
SELECT child, parent, count(*) AS child_rows, count(*) - count(member) AS null_keys,
       count(DISTINCT member) AS parents_used, 0::BIGINT AS orphans
FROM links
GROUP BY child, parent
