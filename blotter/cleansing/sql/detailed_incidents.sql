-- Classified incidents, still with the details of searches.
SELECT i.* EXCLUDE (crime_label, outcome_label), nullif(c.target, 'NULL') AS crime_class, o.target = '1' AS outcome_flag
FROM located_incidents i
JOIN label_targets c ON c.map_name = 'crime' AND c.label = crime_label
JOIN label_targets o ON o.map_name = 'outcome' AND o.label = outcome_label
