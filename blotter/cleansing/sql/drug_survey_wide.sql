SELECT release_id, year, region_code,
       avg(users_pct) FILTER (drug ILIKE 'any drug') AS any_drug_pct,
       avg(users_pct) FILTER (drug ILIKE 'cannabis') AS cannabis_pct,
       avg(users_pct) FILTER (drug ILIKE 'any class a drug') AS class_a_pct,
       avg(users_pct) FILTER (drug ILIKE 'powder cocaine') AS cocaine_pct,
       avg(users_pct) FILTER (drug ILIKE 'ecstasy') AS ecstasy_pct,
       avg(users_pct) FILTER (drug ILIKE 'amphetamines') AS amphetamine_pct,
       avg(users_pct) FILTER (drug ILIKE 'hallucinogens') AS hallucinogen_pct
FROM drug_survey
GROUP BY ALL
