SELECT force_code, force_name, year, nullif(target, 'NULL') AS crime_class, count(*) AS incidents
FROM located_street JOIN label_targets ON map_name = 'crime' AND label = lower(rtrim(crime_type, ' '))
GROUP BY ALL
