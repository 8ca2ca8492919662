WITH months AS (
    SELECT year(first_day)::INT AS year, month(first_day)::INT AS month, quarter(first_day)::INT AS quarter,
           ['Winter', 'Spring', 'Summer', 'Autumn'][month(first_day) % 12 // 3 + 1] AS season
    FROM range(DATE '2005-01-01', DATE '2018-10-18', INTERVAL 1 MONTH) AS days (first_day)
)
SELECT months.*, count(crime_type) AS crimes FROM months LEFT JOIN clean_street USING (year, month) GROUP BY ALL
