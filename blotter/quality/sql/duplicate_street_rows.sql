WITH judged AS (
    SELECT *, crime_id IS NOT NULL AND row_number() OVER copies > 1 AS removed, first(source_file) OVER copies AS kept_file
    FROM street_crimes
    WINDOW copies AS (PARTITION BY crime_id, crime_month, reported_by, falls_within, longitude, latitude, place,
        lsoa_code, lsoa_name, crime_type, last_outcome, context_note ORDER BY source_file DESC)
)
SELECT crime_month, falls_within, count(*) AS staged_rows, count(*) FILTER (NOT removed) AS kept_rows,
       count(*) FILTER (removed) AS removed_rows,
       count(*) FILTER (removed AND source_file <> kept_file) AS removed_from_other_files
FROM judged
GROUP BY ALL
