-- The latest certificate holders of the star's forces, and whether the yearly force dimension has their year.
WITH renamed AS (
    SELECT DISTINCT force_code, if(force_name LIKE '%City%', 'London, City of', force_name) AS force_name FROM dim_geo
)
SELECT renamed.*, h.* EXCLUDE (force_name), d.year IS NOT NULL AS linked
FROM certificate_holders h
JOIN renamed ON lower(rtrim(h.force_name, ' ')) = lower(rtrim(renamed.force_name, ' '))
LEFT JOIN dim_yearly_force d ON d.year = h.year AND d.force_code = renamed.force_code
WHERE release_id = (SELECT max(release_id) FROM sheet_rows)
