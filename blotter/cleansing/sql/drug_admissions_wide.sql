SELECT release_id, year, region_code,
       sum(mental_admissions) FILTER (gender = 'Male') AS mental_male,
       sum(mental_admissions) FILTER (gender = 'Female') AS mental_female,
       sum(poison_admissions) FILTER (gender = 'Male') AS poison_male,
       sum(poison_admissions) FILTER (gender = 'Female') AS poison_female
FROM drug_admissions
GROUP BY ALL
