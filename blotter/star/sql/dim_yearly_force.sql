WITH frame AS (
    SELECT DISTINCT year::INT AS year, force_code, force_name, lower(rtrim(force_name, ' ')) AS name,
           (SELECT max(release_id) FROM sheet_rows) AS release_id,
           if(name = 'city of london', 'london, city of', name) AS licensing_name
    FROM dim_geo, range(2009, 2019) AS years (year)
), licences AS (
    SELECT f.year, f.force_code, weapon, min(new_granted) + min(renewal_granted) AS granted,
           min(new_refused) + min(renewal_refused) + min(revocations) AS refused,
           min(on_issue) AS on_issue, min(weapons) AS weapons
    FROM frame f JOIN (SELECT 'firearm' AS weapon, * FROM firearm_certificates
                       UNION ALL BY NAME SELECT 'shotgun' AS weapon, * FROM shotgun_certificates) s USING (release_id, year)
    WHERE lower(rtrim(s.force_name, ' ')) IN (name, licensing_name)
    GROUP BY f.year, f.force_code, weapon
)
SELECT f.year, f.force_code, f.force_name,
       (SELECT min(s.seizures) FROM drug_seizures s
        WHERE s.release_id = f.release_id AND s.year = f.year AND s.force_code = f.force_code) AS seizures,
       (SELECT min(s.taser_incidents) FROM taser_use s
        WHERE s.release_id = f.release_id AND s.year = f.year AND s.force_code = f.force_code) AS taser_incidents,
       (SELECT min(offences) FROM knife_by_force s WHERE s.release_id = f.release_id AND s.year = f.year
        AND lower(area) IN (name, if(name = 'northumbria', 'northumberland', name))) AS knife_offences,
       (SELECT min(offences) FROM firearm_by_force s WHERE s.release_id = f.release_id AND s.year = f.year
        AND lower(area) IN (name, if(name = 'city of london', 'city  of london', name))) AS firearm_offences,
       a.granted + b.granted AS licences_granted, a.refused + b.refused AS licences_refused,
       a.on_issue + b.on_issue AS certificates, a.weapons + b.weapons AS licensed_firearms,
       (SELECT min(s.dealers) FROM firearm_dealers s WHERE s.release_id = f.release_id AND s.year = f.year
        AND lower(rtrim(s.force_name, ' ')) IN (name, licensing_name)) AS dealers
FROM frame f
LEFT JOIN licences a ON a.year = f.year AND a.force_code = f.force_code AND a.weapon = 'firearm'
LEFT JOIN licences b ON b.year = f.year AND b.force_code = f.force_code AND b.weapon = 'shotgun'
