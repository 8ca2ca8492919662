SELECT year, regr_count(y, x)::BIGINT AS pairs, nullif(corr(y, x), 'NaN'::DOUBLE) AS correlation,
       nullif(regr_slope(y, x), 'NaN'::DOUBLE) AS slope, nullif(regr_intercept(y, x), 'NaN'::DOUBLE) AS intercept
FROM (SELECT year::INT AS year FROM range(2009, 2019) AS years (year))
LEFT JOIN (SELECT year, licensed_firearms AS x, firearm_offences AS y FROM dim_yearly_force) USING (year)
GROUP BY ROLLUP (year)
