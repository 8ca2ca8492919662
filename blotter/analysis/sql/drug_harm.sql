WITH main_regions AS (
    SELECT force_code, region_code FROM dim_geo WHERE region_code IS NOT NULL GROUP BY force_code, region_code
    QUALIFY row_number() OVER (PARTITION BY force_code ORDER BY count(*) DESC, region_code) = 1
), seized AS (
    SELECT year, region_code, sum(seizures) AS seizures
    FROM dim_yearly_force JOIN main_regions USING (force_code) GROUP BY year, region_code
), people AS (
    SELECT year, region_code, sum(population) AS residents FROM dim_population JOIN dim_geo USING (lsoa_code) GROUP BY ALL
)
SELECT year, region_code, region_name, seizures, any_drug_pct / 100 * residents AS drug_users,
       misuse_deaths + poison_deaths AS deaths, mental_male + mental_female + poison_male + poison_female AS admissions,
       deaths / nullif(drug_users, 0) AS deaths_per_user, admissions / nullif(drug_users, 0) AS admissions_per_user
FROM dim_yearly_region LEFT JOIN seized USING (year, region_code) LEFT JOIN people USING (year, region_code)
WHERE (lower(rtrim(region_name, ' ')) IN ('london', 'wales')) IS NOT TRUE
