WITH repaired AS (
    SELECT * REPLACE (
        if(lsoa_code LIKE '%"', lsoa_name, lsoa_code) AS lsoa_code,
        if(lsoa_code LIKE '%"', crime_type, lsoa_name) AS lsoa_name,
        if(lsoa_code LIKE '%"', last_outcome, crime_type) AS crime_type,
        if(lsoa_code LIKE '%"', nullif(split_part(context_note, ',', 1), ''), last_outcome) AS last_outcome,
        CASE WHEN regexp_full_match(crime_month, '\d{4}-(0[1-9]|1[0-2])') THEN crime_month END AS crime_month)
    FROM street_crimes
)
SELECT crime_id, crime_month[1:4]::INT AS year, crime_month[6:7]::INT AS month, falls_within AS area,
       longitude::DOUBLE AS longitude,
       CASE WHEN regexp_full_match(latitude, ' *[+-]?\d{1,15}(\.\d+)? *') THEN latitude::DOUBLE END AS latitude,
       lsoa_code, lsoa_name, crime_type, last_outcome
FROM repaired
WHERE regexp_full_match(longitude, ' *[+-]?\d{1,15}(\.\d+)? *')
  AND lower(rtrim(crime_type, ' ')) NOT IN ('anti-social behaviour', 'bicycle theft', 'burglary',
      'criminal damage and arson', 'other crime', 'other theft', 'public order', 'shoplifting', 'vehicle crime')
