SELECT CASE WHEN regexp_full_match(longitude, ' *[+-]?\d{1,15}(\.\d+)? *') THEN longitude::DOUBLE END AS longitude,
       CASE WHEN regexp_full_match(latitude, ' *[+-]?\d{1,15}(\.\d+)? *') THEN latitude::DOUBLE END AS latitude,
       search_type,
       CASE WHEN regexp_full_match(search_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
           THEN date_trunc('minute', try_strptime(search_time[1:19], '%Y-%m-%dT%H:%M:%S') + INTERVAL 30 SECOND)
       END AS searched_at,
       CASE WHEN lower(rtrim(in_operation, ' ')) IN ('true', '1') THEN true
            WHEN lower(rtrim(in_operation, ' ')) IN ('false', '0') THEN false
       END AS in_operation,
       gender,
       CASE lower(rtrim(age_range, ' ')) WHEN 'under 10' THEN '0-10' WHEN 'over 34' THEN '34+' ELSE age_range END AS age_range,
       legislation,
       CASE WHEN object IN ('article for use in theft', 'stolen goods') THEN 'Theft'
            WHEN object IN ('controlled drugs', 'psychoactive substances') THEN 'Drugs'
            WHEN object IN ('crossbows', 'offensive weapons', 'anything to threaten or harm anyone', 'firearms') THEN 'Weapons'
            WHEN object = 'articles for use in criminal damage' THEN 'Criminal damage'
            ELSE object_of_search
       END AS object_of_search,
       outcome
FROM (SELECT *, lower(rtrim(object_of_search, ' ')) AS object FROM stop_searches)
