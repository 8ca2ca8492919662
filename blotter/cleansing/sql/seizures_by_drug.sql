SELECT release_id, row_no, 2017 AS year, force_code, force_name,
       if(header = 'F25', 'Unknown', trim(regexp_replace(header, '[[:digit:][:punct:]]', '', 'g'))) AS drug,
       figure[header] AS seizures
FROM seizure_rows, unnest(['Cocaine', 'Crack', 'Ecstasy', 'Heroin', 'LSD', 'Methadone 5', 'Morphine', 'Other Class A',
    'Cannabis 3', 'Amphetamines', 'Barbiturates 6', 'Ketamine 8', 'Mephedrone (non-injection)', 'Other Class B',
    'Anabolic steroids', 'Benzodiazepines 7', 'GHB', 'Temazepam', 'Other Class C', 'F25']) AS drugs (header)
WHERE sheet = 'seizures_drug' AND length(name) < 25 AND NOT regexp_matches(name, 'england|british|border')
