SELECT crime_class, outcome_flag,
       (SELECT count(*) FROM classify_incidents i
        WHERE i.crime_class IS NOT DISTINCT FROM classes.crime_class AND i.outcome_flag = flags.outcome_flag) AS incidents
FROM unnest(['Drugs', 'Weapons', 'Violence & sexual crime', 'Theft & robbery', 'Criminal damage or disorder', NULL])
         AS classes (crime_class),
     unnest([true, false]) AS flags (outcome_flag)
