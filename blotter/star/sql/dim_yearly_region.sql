WITH frame AS (
    SELECT year::INT AS year, region_code, min(region_name) AS region_name,
           (SELECT max(release_id) FROM sheet_rows) AS release_id
    FROM dim_geo, range(2005, 2019) AS years (year)
    WHERE region_code IS NOT NULL
    GROUP BY year, region_code
), deaths AS (
    SELECT release_id, year, region_code, min(misuse_deaths) AS misuse_deaths, min(poison_deaths) AS poison_deaths
    FROM drug_deaths
    GROUP BY release_id, year, region_code
)
SELECT * EXCLUDE (release_id)
FROM frame
LEFT JOIN drug_survey_wide USING (release_id, year, region_code)
LEFT JOIN deaths USING (release_id, year, region_code)
LEFT JOIN drug_admissions_wide USING (release_id, year, region_code)
