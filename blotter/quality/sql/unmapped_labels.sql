WITH carried (source, map_name, written) AS (
    SELECT 'street', 'crime', crime_type FROM clean_street
    UNION ALL SELECT 'street', 'outcome', last_outcome FROM clean_street
    UNION ALL SELECT 'search', 'crime', object_of_search FROM clean_searches
    UNION ALL SELECT 'search', 'outcome', outcome FROM clean_searches
)
SELECT source, map_name, label, count(*) AS incidents
FROM (SELECT *, lower(rtrim(coalesce(written, 'NULL'), ' ')) AS label FROM carried)
ANTI JOIN label_targets USING (map_name, label)
GROUP BY ALL
