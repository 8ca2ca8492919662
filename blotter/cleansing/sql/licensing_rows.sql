-- The detail rows of the four licensing sheets.
SELECT sheet, figure, whole, release_id, row_no,
       2000 + nullif(regexp_extract(cell['Year'], '\d\d$'), '')::INT AS year,
       cell['Region'] AS region, cell['Police force area'] AS force_name,
       whole['Granted'] AS new_granted, whole['Refused'] AS new_refused,
       whole['Granted1'] AS renewal_granted, whole['Refused1'] AS renewal_refused
FROM sheet_data
WHERE NOT starts_with(cell['Police force area'], '*')
