-- Every staged outcome, repaired and typed.
WITH flagged AS (
    SELECT *, lsoa_code LIKE '%"' AS shifted, regexp_full_match(outcome_month, '\d{4}-(0[1-9]|1[0-2])') AS dated
    FROM crime_outcomes
)
SELECT crime_id, outcome_month,
       CASE WHEN dated THEN outcome_month[1:4]::INT END AS year, CASE WHEN dated THEN outcome_month[6:7]::INT END AS month,
       falls_within AS area,
       CASE WHEN regexp_full_match(longitude, ' *[+-]?\d{1,15}(\.\d+)? *') THEN longitude::DOUBLE END AS longitude,
       CASE WHEN regexp_full_match(latitude, ' *[+-]?\d{1,15}(\.\d+)? *') THEN latitude::DOUBLE END AS latitude,
       if(shifted, lsoa_name, lsoa_code) AS lsoa_code,
       if(shifted, nullif(split_part(outcome_type, ',', 1), ''), lsoa_name) AS lsoa_name,
       if(shifted, nullif(regexp_extract(outcome_type, '(?s),(.*)', 1), ''), outcome_type) AS outcome_type
FROM flagged
