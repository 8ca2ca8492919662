SELECT force_code, region_code, count(*) AS lsoas,
       count(*) / sum(count(*)) OVER (PARTITION BY force_code) AS force_share,
       count(*) / sum(count(*)) OVER (PARTITION BY region_code) AS region_share,
       row_number() OVER (PARTITION BY force_code ORDER BY count(*) DESC, region_code) = 1 AS is_main
FROM area_hierarchy
WHERE region_code IS NOT NULL
GROUP BY force_code, region_code
