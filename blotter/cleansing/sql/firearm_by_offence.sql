SELECT release_id, year, total['homicide3'] AS homicide,
       coalesce(total['attempted murder and other most serious violence'],
                total['attempted murder and gbh with intent offences4'],
                total['attempted murder, assault with intent to cause serious harm and endangering life4']) AS attempted_murder,
       total['other'] AS other_violence, total['robbery'] AS robbery, total['burglary'] AS burglary,
       total['criminal damage'] AS criminal_damage, total['public fear, alarm or distress'] AS public_fear,
       total['possession of weapons'] AS possession, total['other firearm offences'] AS other
FROM firearm_figures
WHERE sheet = 'firearm_offence'
