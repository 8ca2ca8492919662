-- The outcome lines of a delivery that staging accepts.
WITH split AS (
    SELECT file_path, string_split(line, ',') AS f FROM decoded_lines
    WHERE file_path ILIKE '%outcomes.csv' AND line_no > 1 AND line <> ''
)
SELECT nullif(f[1], '') AS crime_id, nullif(f[2], '') AS outcome_month, nullif(f[3], '') AS reported_by,
       nullif(f[4], '') AS falls_within, nullif(f[5], '') AS longitude, nullif(f[6], '') AS latitude,
       nullif(f[7], '') AS place, nullif(f[8], '') AS lsoa_code, nullif(f[9], '') AS lsoa_name,
       nullif(left(array_to_string(f[10:], ','), 1000), '') AS outcome_type, file_path AS source_file
FROM split
WHERE len(f) >= 10
  AND greatest(length(f[1]), length(f[3]), length(f[4])) <= 200
  AND greatest(length(f[7]), length(f[9])) <= 100
  AND greatest(length(f[2]), length(f[5]), length(f[6]), length(f[8])) <= 50
