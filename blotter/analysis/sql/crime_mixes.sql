SELECT lsoa_code, count(*) AS crimes,
       avg((target = 'Drugs')::INT) AS drugs_share, avg((target = 'Weapons')::INT) AS weapons_share,
       avg((target = 'Theft & robbery')::INT) AS theft_share, avg((target = 'Violence & sexual crime')::INT) AS violence_share
FROM clean_street JOIN label_targets ON map_name = 'crime' AND label = lower(rtrim(crime_type, ' '))
WHERE lsoa_code IS NOT NULL AND target IN ('Drugs', 'Weapons', 'Theft & robbery', 'Violence & sexual crime')
GROUP BY lsoa_code
