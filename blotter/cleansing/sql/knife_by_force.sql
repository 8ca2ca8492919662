WITH figures AS (
    SELECT *, 2009 + ('0' || header[7:])::INT AS year
    FROM sheet_cells
    WHERE sheet = 'knife_force' AND regexp_full_match(header, 'Number[1-8]?') AND figure IS NOT NULL
      AND NOT regexp_matches(label, '(?i)^wales *$|region|england')
)
SELECT release_id, row_no, year, rtrim(label, ' ') AS area,
       trunc(min(figure) OVER (PARTITION BY release_id, year, lower(rtrim(label, ' '))))::BIGINT AS offences
FROM figures
