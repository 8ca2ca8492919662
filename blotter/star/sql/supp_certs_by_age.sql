SELECT year, force_code, force_name, bands.*, linked
FROM linked_holders, LATERAL (VALUES
    ('Firearm', '14-17', firearm_14_17), ('Firearm', '18-34', firearm_18_34), ('Firearm', '35-49', firearm_35_49),
    ('Firearm', '50-64', firearm_50_64), ('Firearm', '65+', firearm_65_plus),
    ('Shotgun', '0-13', shotgun_0_13), ('Shotgun', '14-17', shotgun_14_17), ('Shotgun', '18-34', shotgun_18_34),
    ('Shotgun', '35-49', shotgun_35_49), ('Shotgun', '50-64', shotgun_50_64), ('Shotgun', '65+', shotgun_65_plus)
) AS bands (weapon_type, age_range, certificates)
