SELECT * EXCLUDE (sheet, figure, whole), whole['Revocations'] AS revocations,
       whole['Shotgun certificates on issue as at 31 March'] AS on_issue,
       whole['Shotguns covered by certificates in force as at 31 March'] AS weapons,
       figure['Shotguns per 100,000 people as at 31 March'] AS weapons_per_100k
FROM licensing_rows
WHERE sheet = 'shotgun_certs'
