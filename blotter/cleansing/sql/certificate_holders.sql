SELECT release_id, row_no, year, region, force_name,
       whole['Females'] AS firearm_female, whole['Males'] AS firearm_male, whole['Gender not _known'] AS firearm_unknown,
       whole['Females1'] AS shotgun_female, whole['Males1'] AS shotgun_male, whole['Gender not known'] AS shotgun_unknown,
       whole['14 to 17'] AS firearm_14_17, whole['18 to 34'] AS firearm_18_34, whole['35 to 49'] AS firearm_35_49,
       whole['50 to 64'] AS firearm_50_64, whole['65 and _over'] AS firearm_65_plus,
       whole['13 and _under1'] AS shotgun_0_13, whole['14 to 171'] AS shotgun_14_17, whole['18 to 341'] AS shotgun_18_34,
       whole['35 to 491'] AS shotgun_35_49, whole['50 to 641'] AS shotgun_50_64, whole['65 and _over1'] AS shotgun_65_plus
FROM licensing_rows
WHERE sheet = 'holders'
