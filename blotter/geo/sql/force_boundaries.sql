SELECT code AS force_code, name AS force_name, polygons, holes, round(area, 2) AS area_sq_km
FROM shape_areas
WHERE layer = 'force'
