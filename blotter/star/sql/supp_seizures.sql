SELECT s.* EXCLUDE (release_id, row_no), d.year IS NOT NULL AS linked
FROM seizures_by_drug s LEFT JOIN dim_yearly_force d ON d.year = s.year AND d.force_code = s.force_code
WHERE release_id = (SELECT max(release_id) FROM sheet_rows)
