SELECT area, year, count(*) AS row_count, count(DISTINCT crime_id) AS crimes,
       count(DISTINCT (longitude, latitude)) FILTER (latitude IS NOT NULL) AS points
FROM clean_street
WHERE area IS NOT NULL AND year IS NOT NULL
GROUP BY CUBE (area, year)
