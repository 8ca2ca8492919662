SELECT year, force_code, force_name, genders.*, linked
FROM linked_holders, LATERAL (VALUES
    ('Firearm', 'Female', firearm_female), ('Firearm', 'Male', firearm_male), ('Firearm', 'Unknown', firearm_unknown),
    ('Shotgun', 'Female', shotgun_female), ('Shotgun', 'Male', shotgun_male), ('Shotgun', 'Unknown', shotgun_unknown)
) AS genders (weapon_type, gender, certificates)
