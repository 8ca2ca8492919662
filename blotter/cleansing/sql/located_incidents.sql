-- Located crimes and searches, with their labels as the crosswalks know them.
SELECT 'street' AS source, year, month, force_code, lsoa_code,
       lower(rtrim(crime_type, ' ')) AS crime_label, lower(rtrim(coalesce(last_outcome, 'NULL'), ' ')) AS outcome_label
FROM located_street
UNION ALL BY NAME
SELECT 'search' AS source, year(searched_at)::INT AS year, month(searched_at)::INT AS month, force_code, lsoa_code,
       lower(rtrim(coalesce(object_of_search, 'NULL'), ' ')) AS crime_label,
       lower(rtrim(coalesce(outcome, 'NULL'), ' ')) AS outcome_label, search_type, gender, age_range, legislation
FROM located_searches
