WITH layouts (feed, header) AS (VALUES
    ('street', 'Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,LSOA code,LSOA name,'
        || 'Crime type,Last outcome category,Context'),
    ('outcomes', 'Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,LSOA code,LSOA name,Outcome type'),
    ('search', 'Type,Date,Part of a policing operation,Policing operation,Latitude,Longitude,Gender,Age range,'
        || 'Self-defined ethnicity,Officer-defined ethnicity,Legislation,Object of search,Outcome,'
        || 'Outcome linked to object of search,Removal of more than just outer clothing')
), lines AS (
    SELECT *, line_no > 1 AND line <> '' AS is_data,
           len(string_split(line, ',')) - len(string_split(header, ',')) AS surplus
    FROM decoded_lines LEFT JOIN layouts ON ends_with(lower(file_path), feed || '.csv')
)
SELECT file_path, feed,
       CASE WHEN feed IS NOT NULL THEN bool_or(line_no = 1 AND line = header) END AS header_ok,
       count(*) FILTER (is_data) AS data_lines,
       CASE WHEN feed IS NOT NULL THEN count(*) FILTER (is_data AND surplus < 0) END AS short_lines,
       CASE WHEN feed IS NOT NULL THEN count(*) FILTER (is_data AND surplus > 0) END AS overflow_lines,
       count(*) FILTER (is_data AND strlen(line) > length(line)) AS non_ascii_lines
FROM lines
GROUP BY file_path, feed
