SELECT crime_id, year, month, lsoa_code, crime_type FROM clean_street
