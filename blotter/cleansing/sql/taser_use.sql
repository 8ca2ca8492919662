WITH yearly AS (
    SELECT release_id, sheet[-4:]::INT AS year, lower(trim(label, ' ')) AS name,
           figure[if(sheet = 'taser_2014', 'Total8', 'Total')] AS incidents
    FROM sheet_data
    WHERE sheet IN ('taser_2014', 'taser_2015', 'taser_2016')
), figures AS (
    SELECT release_id, year, lower(trim(label, ' ')) AS name, sum(figure) AS incidents
    FROM sheet_period_cells
    WHERE sheet = 'taser_2009_13' AND figure IS NOT NULL AND NOT regexp_matches(label, '(?i)region|total')
    GROUP BY ALL
    UNION ALL
    SELECT * FROM yearly
    WHERE name NOT IN ('wales', 'london') AND (name IN ('avon & somerset', 'devon & cornwall')
        OR EXISTS (SELECT * FROM force_shapes WHERE contains(lower(pfa16nm), name)))
)
SELECT release_id, year, pfa16cd AS force_code, pfa16nm AS force_name, min(incidents) AS taser_incidents
FROM figures JOIN force_shapes
  ON lower(pfa16nm) = if(name LIKE '%metropolitan%', 'metropolitan police', replace(name, '&', 'and'))
GROUP BY ALL
