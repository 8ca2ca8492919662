WITH dated AS (
    SELECT *, last_value(whole['Registration Year'] IGNORE NULLS) OVER (PARTITION BY release_id ORDER BY row_no) AS stated
    FROM sheet_data
    WHERE sheet = 'deaths'
)
SELECT release_id, row_no, stated::INT AS year, trim(cell['Area code'], ' ') AS region_code,
       trim(cell['Area name'], ' ') AS region_name, figure['Deaths1'] AS misuse_deaths,
       figure['Deaths'] - figure['Deaths1'] AS poison_deaths
FROM dated
WHERE stated BETWEEN 2000 AND 9999 AND region_name IS NOT NULL AND region_code <> 'E92000001'
