SELECT ['Winter', 'Spring', 'Summer', 'Autumn'][month(searched_at) % 12 // 3 + 1] AS season,
       dayname(searched_at) AS day_name, isodow(searched_at) <= 5 AS is_weekday, hour(searched_at)::INT AS hour,
       count(*) AS searches, count(*) FILTER (lower(rtrim(object_of_search, ' ')) = 'drugs') AS drug_searches,
       count(*) FILTER (lower(rtrim(object_of_search, ' ')) = 'weapons') AS weapon_searches
FROM clean_searches
WHERE searched_at IS NOT NULL
GROUP BY ALL
