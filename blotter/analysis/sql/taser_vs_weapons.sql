SELECT year, force_code, force_name, taser_incidents,
       count(*) FILTER (crime_class = 'Weapons') AS weapon_incidents,
       count(*) FILTER (crime_class = 'Violence & sexual crime') AS violent_incidents,
       1000 * taser_incidents / nullif(weapon_incidents + violent_incidents, 0) AS tasers_per_1000
FROM dim_yearly_force LEFT JOIN fact_incident USING (year, force_code)
GROUP BY year, force_code, force_name, taser_incidents
