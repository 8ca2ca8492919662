WITH labels AS (
    SELECT sheet, lower(trim(replace(regexp_replace(cells[1], '[0-9]', '', 'g'), '&', 'and'), ' ')) AS label,
           count(*) AS row_count
    FROM sheet_rows
    WHERE row_no > 0 AND sheet IN ('firearm_force', 'knife_force', 'seizures_year', 'seizures_drug',
        'taser_2009_13', 'taser_2014', 'taser_2015', 'taser_2016')
    GROUP BY ALL
), matches AS (
    SELECT sheet, label, row_count, count(pfa16cd) AS candidates, min(pfa16cd) AS any_code,
           min(pfa16cd) FILTER (lower(pfa16nm) = label) AS equal_code
    FROM labels LEFT JOIN force_shapes ON contains(lower(pfa16nm), label)
    WHERE label <> ''
    GROUP BY ALL
)
SELECT sheet, label, row_count, candidates,
       if(equal_code IS NOT NULL, 'exact', ['unknown', 'contained', 'ambiguous'][least(candidates, 2) + 1]) AS verdict,
       if(candidates = 1, any_code, equal_code) AS force_code
FROM matches
