SELECT source, year, month, force_code, lsoa_code, crime_class, outcome_flag FROM detailed_incidents
