SELECT code AS lsoa_code, name AS lsoa_name, polygons, holes, round(area, 6) AS area_sq_km
FROM shape_areas
WHERE layer = 'lsoa'
