WITH regional AS (
    SELECT DISTINCT sheet, release_id, cell['F1'] AS region_code,
           [figure['Male'], figure['Female'], figure['Male2'], figure['Female2'],
            figure['Male4'], figure['Female4'], figure['Male6'], figure['Female6']] AS counts
    FROM sheet_data
    WHERE cell['F1'] IN (SELECT rgn11cd FROM area_lookup WHERE lower(rtrim(rgn11nm, ' ')) <> 'scotland')
)
SELECT release_id, (2017 - n // 2)::INT AS year, region_code, if(n % 2 = 0, 'Male', 'Female') AS gender,
       mental.counts[n + 1] AS mental_admissions, poison.counts[n + 1] AS poison_admissions
FROM regional mental JOIN regional poison USING (release_id, region_code), range(8) AS cells (n)
WHERE mental.sheet = 'admissions_mental' AND poison.sheet = 'admissions_poison'
