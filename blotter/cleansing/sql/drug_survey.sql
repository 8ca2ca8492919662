WITH cleansed AS (
    SELECT release_id, sheet, row_no, trim(regexp_replace(label, '[[:digit:][:punct:]]', '', 'g'), ' ') AS name,
           regexp_matches(name, '(?i)powder|ecstasy|hallucinogens|amphetamines|cannabis|class a|any drug') AS is_heading
    FROM sheet_data
    WHERE sheet = 'survey'
), headed AS (
    SELECT *, if(name ILIKE '%yorkshire%', 'yorkshire', lower(name)) AS region,
           last_value(if(is_heading, name, NULL) IGNORE NULLS) OVER (PARTITION BY release_id ORDER BY row_no) AS drug
    FROM cleansed
), regions AS (
    SELECT DISTINCT rgn11cd, if(rgn11nm ILIKE '%yorkshire%', 'yorkshire', lower(rtrim(rgn11nm, ' '))) AS region
    FROM area_lookup
)
SELECT release_id, row_no, year, rgn11cd AS region_code, drug, figure AS users_pct
FROM headed JOIN regions USING (region) JOIN sheet_period_cells USING (release_id, sheet, row_no)
WHERE region <> 'scotland' AND rgn11cd IS NOT NULL
