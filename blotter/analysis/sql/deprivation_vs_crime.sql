WITH pairs AS (
    SELECT rank_domain, replace(index_name, '_rank', '') AS deprivation, crime_class, x, coalesce(facts, 0) AS y
    FROM dim_geo UNPIVOT INCLUDE NULLS (x FOR index_name IN (COLUMNS('_rank$')))
    CROSS JOIN (SELECT DISTINCT crime_class FROM dim_crime_outcome WHERE crime_class IS NOT NULL)
    LEFT JOIN (SELECT lsoa_code, crime_class, count(*) AS facts FROM fact_incident GROUP BY ALL) USING (lsoa_code, crime_class)
), positions AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_position, (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_position
    FROM pairs
    WINDOW by_x AS (PARTITION BY rank_domain, deprivation, crime_class, x IS NULL ORDER BY x),
           by_y AS (PARTITION BY rank_domain, deprivation, crime_class, x IS NULL ORDER BY y)
)
SELECT rank_domain, deprivation, crime_class, count(x) AS lsoas, nullif(corr(x, y), 'NaN'::DOUBLE) AS pearson,
       nullif(corr(x_position, y_position) FILTER (x IS NOT NULL), 'NaN'::DOUBLE) AS spearman
FROM positions
GROUP BY ALL
