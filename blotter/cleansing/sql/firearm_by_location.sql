SELECT release_id, year, total['shop, stall etc.'] AS shop, total['garage, service station'] AS garage,
       total['post office'] AS post_office, total['bank'] + total['building society'] AS bank,
       total['residential2'] AS residential, total['public highway'] AS road, total['other premises or open space'] AS other
FROM firearm_figures
WHERE sheet = 'firearm_location'
