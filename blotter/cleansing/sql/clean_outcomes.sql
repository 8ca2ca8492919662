SELECT * EXCLUDE (outcome_month) FROM typed_outcomes WHERE crime_id IN (SELECT crime_id FROM clean_street)
