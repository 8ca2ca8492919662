WITH details AS (
    SELECT rtrim(search_type, ' ') AS a, rtrim(gender, ' ') AS b, rtrim(age_range, ' ') AS c,
           rtrim(legislation, ' ') AS d, 1 AS weight
    FROM located_searches
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, 0
)
SELECT max(a) AS search_type, max(b) AS gender, max(c) AS age_range, max(d) AS legislation, sum(weight)::BIGINT AS searches
FROM details
GROUP BY lower(a), lower(b), lower(c), lower(d)
