SELECT release_id, row_no, 2000 + nullif(regexp_extract(label, '\d\d$'), '')::INT AS year,
       whole['Attempted murder'] AS attempted_murder, whole['Threats to kill'] AS threats_to_kill,
       whole['Assault with injury and intent to cause serious harm'] AS assault, whole['Robbery'] AS robbery,
       whole['Rape'] AS rape, whole['Sexual assault'] AS sexual_assault, whole['Homicide'] AS homicide
FROM sheet_data
WHERE sheet = 'knife_offence' AND (label ILIKE '%year ending%') IS NOT TRUE
