WITH listed (table_name, release_id, year, code, name) AS (
    SELECT 'taser_use', release_id, year, force_code, NULL FROM taser_use
    UNION SELECT 'drug_seizures', release_id, year, force_code, NULL FROM drug_seizures
    UNION SELECT 'firearm_certificates', release_id, year, NULL, force_name FROM firearm_certificates
    UNION SELECT 'shotgun_certificates', release_id, year, NULL, force_name FROM shotgun_certificates
    UNION SELECT 'firearm_dealers', release_id, year, NULL, force_name FROM firearm_dealers
    UNION SELECT 'certificate_holders', release_id, year, NULL, force_name FROM certificate_holders
    UNION SELECT 'firearm_by_force', release_id, year, NULL, area FROM firearm_by_force
    UNION SELECT 'knife_by_force', release_id, year, NULL, area FROM knife_by_force
), per_force AS (
    SELECT table_name, release_id, year, pfa16cd, count(*) FILTER (
               code = pfa16cd OR spelling = lower(rtrim(pfa16nm, ' '))
               OR pfa16nm = 'Northumbria' AND spelling = 'northumberland'
               OR pfa16nm = 'City of London' AND spelling IN ('london, city of', 'city  of london')) > 0 AS found
    FROM (SELECT *, lower(rtrim(name, ' ')) AS spelling FROM listed WHERE year IS NOT NULL), force_shapes
    GROUP BY ALL
)
SELECT table_name, release_id, year, count(*) FILTER (found) AS forces_found, count(*) FILTER (NOT found) AS forces_missing,
       coalesce(string_agg(pfa16cd, ',' ORDER BY pfa16cd) FILTER (NOT found), '') AS missing_codes
FROM per_force
GROUP BY ALL
