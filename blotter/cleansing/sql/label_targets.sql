-- The usable rows of the crosswalks.
SELECT DISTINCT map_name, lower(rtrim(og, ' ')) AS label, mapped_to AS target
FROM crosswalks
WHERE og IS NOT NULL AND (map_name = 'crime' AND mapped_to IS NOT NULL OR map_name = 'outcome' AND mapped_to IN ('0', '1'))
