SELECT release_id, year, max(rtrim(label, ' ')) AS area, min(figure) AS offences
FROM sheet_period_cells
WHERE sheet = 'firearm_force' AND figure IS NOT NULL
  AND lower(rtrim(label, ' ')) NOT IN ('east', 'south west', 'south east', 'north west', 'north east', 'wales',
      'yorkshire and the humber', 'london', 'east midlands')
GROUP BY release_id, year, lower(rtrim(label, ' '))
