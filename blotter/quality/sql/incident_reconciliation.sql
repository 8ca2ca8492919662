WITH in_force AS (
    SELECT longitude, latitude FROM containing_shapes WHERE layer = 'force'
), in_both AS (
    SELECT * FROM in_force INTERSECT SELECT longitude, latitude FROM containing_shapes WHERE layer = 'lsoa'
), stages (source, stage) AS (
    SELECT 'street', 'staged' FROM street_crimes
    UNION ALL SELECT 'search', 'staged' FROM stop_searches
    UNION ALL SELECT 'street', 'clean' FROM clean_street
    UNION ALL SELECT 'search', 'clean' FROM clean_searches
    UNION ALL SELECT 'street', 'locatable' FROM clean_street SEMI JOIN in_force USING (longitude, latitude)
    UNION ALL SELECT 'search', 'locatable' FROM clean_searches SEMI JOIN in_both USING (longitude, latitude)
    UNION ALL SELECT source, 'located' FROM located_incidents
    UNION ALL SELECT source, 'mappable' FROM located_incidents
        WHERE crime_label IN (SELECT label FROM label_targets WHERE map_name = 'crime')
          AND outcome_label IN (SELECT label FROM label_targets WHERE map_name = 'outcome')
    UNION ALL SELECT source, 'classified' FROM classify_incidents
    UNION ALL VALUES ('street', NULL), ('search', NULL)
), totals AS (
    PIVOT stages ON stage IN ('staged', 'clean', 'locatable', 'located', 'mappable', 'classified') USING count(*)
)
SELECT source, staged AS staged_rows, staged - clean AS cleaned_out, clean - locatable AS unlocated,
       located - locatable AS extra_matches, located - mappable AS unmapped, classified - mappable AS extra_mappings,
       classified AS fact_rows
FROM totals
