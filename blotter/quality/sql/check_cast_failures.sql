WITH staged (table_name, column_name, raw_value) AS (
    SELECT 'street_crimes', name, value FROM (UNPIVOT street_crimes ON longitude, latitude, crime_month)
    UNION ALL SELECT 'crime_outcomes', name, value FROM (UNPIVOT crime_outcomes ON longitude, latitude, outcome_month)
    UNION ALL SELECT 'stop_searches', name, value FROM (UNPIVOT stop_searches ON longitude, latitude, search_time, in_operation)
), judged AS (
    SELECT *, CASE
        WHEN column_name LIKE '%itude' THEN regexp_full_match(raw_value, ' *[+-]?\d{1,15}(\.\d+)? *')
        WHEN column_name LIKE '%month' THEN regexp_full_match(raw_value, '\d{4}-(0[1-9]|1[0-2])')
        WHEN column_name = 'in_operation' THEN lower(rtrim(raw_value, ' ')) IN ('true', 'false', '1', '0')
        ELSE regexp_full_match(raw_value, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            AND try_strptime(raw_value[1:19], '%Y-%m-%dT%H:%M:%S') IS NOT NULL
    END AS readable
    FROM staged
)
SELECT table_name, column_name, raw_value, if(readable, 'out_of_range', 'unreadable') AS problem, count(*) AS row_count
FROM judged
WHERE NOT readable OR abs(try_cast(raw_value AS DOUBLE)) > CASE column_name WHEN 'longitude' THEN 180 WHEN 'latitude' THEN 90 END
GROUP BY ALL
