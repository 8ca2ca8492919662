WITH found AS (
    SELECT longitude, latitude, list(code) AS codes FROM containing_shapes WHERE layer = 'lsoa' GROUP BY ALL
)
SELECT area, count(*) AS crimes,
       count(*) FILTER (list_contains(codes, lsoa_code)) AS agree,
       count(*) FILTER (lsoa_code IS NOT NULL AND NOT list_contains(codes, lsoa_code)) AS disagree,
       count(*) FILTER (codes IS NOT NULL AND lsoa_code IS NULL) AS undeclared,
       count(*) FILTER (codes IS NULL) AS unmatched
FROM clean_street LEFT JOIN found USING (longitude, latitude)
GROUP BY area
