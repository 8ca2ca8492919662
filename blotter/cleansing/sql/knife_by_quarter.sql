SELECT release_id, row_no, right(trim(label, ' '), 4)::INT AS year,
       CASE upper(left(trim(label, ' '), 2)) WHEN 'Q1' THEN 1 WHEN 'Q2' THEN 2 WHEN 'Q3' THEN 3 ELSE 4 END AS quarter,
       whole['Aged 10 to 17'] AS minor, whole['Aged 18 and over'] AS adult, whole['Caution'] AS caution,
       whole['Absolute / Conditional discharge'] AS discharged, whole['Fine'] AS fine,
       whole['Community sentence'] AS community_sentence, whole['Suspended sentence'] AS suspended_sentence,
       whole['Immediate custody'] AS immediate_custody, whole['Other disposal 4'] AS other_disposal
FROM sheet_data
WHERE sheet = 'knife_quarter' AND regexp_matches(label, '\d{4} *$')
