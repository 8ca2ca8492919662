-- The search lines of a delivery that staging accepts.
WITH split AS (
    SELECT file_path, string_split(line, ',') AS f FROM decoded_lines
    WHERE file_path ILIKE '%search.csv' AND line_no > 1 AND line <> ''
)
SELECT nullif(f[1], '') AS search_type, nullif(f[2], '') AS search_time, nullif(f[3], '') AS in_operation,
       nullif(left(f[4], 50), '') AS operation_name, nullif(f[5], '') AS latitude, nullif(f[6], '') AS longitude,
       nullif(f[7], '') AS gender, nullif(f[8], '') AS age_range, nullif(f[9], '') AS self_ethnicity,
       nullif(f[10], '') AS officer_ethnicity, nullif(f[11], '') AS legislation, nullif(f[12], '') AS object_of_search,
       nullif(left(f[13], 1000), '') AS outcome, nullif(left(f[14], 1000), '') AS outcome_linked,
       nullif(left(array_to_string(f[15:], ','), 1000), '') AS clothing_removed, file_path AS source_file
FROM split
WHERE len(f) >= 15
  AND greatest(length(f[11]), length(f[12])) <= 1000
  AND greatest(length(f[1]), length(f[9]), length(f[10])) <= 100
  AND greatest(length(f[2]), length(f[3]), length(f[5]), length(f[6]), length(f[7]), length(f[8])) <= 50
