SELECT * EXCLUDE (sheet, figure, whole),
       whole['Granted2'] AS variation_granted, whole['Refused2'] AS variation_refused, whole['Revocations'] AS revocations,
       whole['Firearm certificates on issue as at 31 March'] AS on_issue,
       whole['Firearms covered by certificates on issue as at 31 March'] AS weapons,
       figure['Firearms per 100,000 people as at 31 March'] AS weapons_per_100k
FROM licensing_rows
WHERE sheet = 'firearm_certs'
