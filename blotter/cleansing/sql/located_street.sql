SELECT code AS force_code, name AS force_name, lsoa_code, lsoa_name, year, month, crime_type, last_outcome,
       longitude, latitude
FROM clean_street JOIN containing_shapes USING (longitude, latitude)
WHERE layer = 'force'
