SELECT f.code AS force_code, f.name AS force_name, l.code AS lsoa_code, l.name AS lsoa_name,
       searched_at, search_type, object_of_search, in_operation, gender, age_range, legislation, outcome
FROM clean_searches
JOIN containing_shapes f USING (longitude, latitude)
JOIN containing_shapes l USING (longitude, latitude)
WHERE f.layer = 'force' AND l.layer = 'lsoa'
