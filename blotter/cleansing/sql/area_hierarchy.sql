WITH per_code AS (
    SELECT * FROM area_lookup QUALIFY oa11cd = min(oa11cd) OVER (PARTITION BY lsoa11cd)
), per_name AS (
    SELECT * FROM per_code QUALIFY oa11cd = min(oa11cd) OVER (PARTITION BY lower(rtrim(lsoa11nm, ' ')))
), latest AS (
    SELECT max(release_id) AS release_id FROM sheet_rows
), votes AS (
    SELECT lsoa11cd, lsoa11nm, force_code, force_name, rgn11cd, rgn11nm, count(*) AS crimes
    FROM per_name JOIN located_street ON lower(rtrim(lsoa11nm, ' ')) = lower(rtrim(lsoa_name, ' '))
    WHERE lower(rtrim(rgn11nm, ' ')) <> 'scotland'
      AND lower(rtrim(rgn11nm, ' ')) IN (SELECT lower(rtrim(region, ' ')) FROM firearm_dealers JOIN latest USING (release_id))
      AND force_code IN (SELECT force_code FROM drug_seizures JOIN latest USING (release_id))
    GROUP BY ALL
)
SELECT lsoa11cd AS lsoa_code, lsoa11nm AS lsoa_name, force_code, force_name, rgn11cd AS region_code, rgn11nm AS region_name
FROM votes
QUALIFY row_number() OVER (PARTITION BY lsoa11cd ORDER BY crimes DESC, force_code) = 1
