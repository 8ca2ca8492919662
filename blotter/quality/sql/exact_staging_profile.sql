WITH cells (table_name, column_name, cell) AS (
    SELECT 'street_crimes', * FROM street_crimes UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'stop_searches', * FROM stop_searches UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'crime_outcomes', * FROM crime_outcomes UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (contains(cell, '"')) AS with_quotes, min(length(cell))::INT AS min_length,
       max(length(cell))::INT AS max_length, count(DISTINCT cell) AS distinct_values
FROM cells
GROUP BY ALL
