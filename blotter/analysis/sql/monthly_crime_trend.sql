WITH counted AS (
    SELECT force_code, crime_class, year, month, count(*) AS found
    FROM classify_incidents SEMI JOIN dim_date USING (year, month)
    WHERE source = 'street' AND crime_class IS NOT NULL
    GROUP BY ALL
), span AS (
    SELECT year, month FROM dim_date
    WHERE year * 12 + month BETWEEN (SELECT min(year * 12 + month) FROM counted) AND (SELECT max(year * 12 + month) FROM counted)
), filled AS (
    SELECT force_code, crime_class, year, month, coalesce(found, 0) AS incidents
    FROM (SELECT DISTINCT force_code, crime_class FROM counted) CROSS JOIN span
    LEFT JOIN counted USING (force_code, crime_class, year, month)
)
SELECT *, if(row_number() OVER series >= 12, sum(incidents) OVER (series ROWS 11 PRECEDING), NULL)::BIGINT AS rolling_12_months,
       incidents - lag(incidents, 12) OVER series AS change_on_year
FROM filled
WINDOW series AS (PARTITION BY force_code, crime_class ORDER BY year, month)
