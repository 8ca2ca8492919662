WITH RECURSIVE gaps AS (
    SELECT lsoa_code FROM lsoa_boundaries EXCEPT SELECT lsoa_code FROM area_hierarchy
), steps AS (
    SELECT lsoa_a AS here, lsoa_b AS there FROM lsoa_neighbours UNION SELECT lsoa_b, lsoa_a FROM lsoa_neighbours
), walks (lsoa_code, force_code, hops) AS (
    SELECT lsoa_code, force_code, 0 FROM area_hierarchy
    UNION
    SELECT there, force_code, hops + 1
    FROM walks JOIN steps ON here = walks.lsoa_code JOIN gaps ON gaps.lsoa_code = there
    WHERE hops < (SELECT count(*) FROM gaps)
)
SELECT lsoa_code, force_code, hops
FROM gaps LEFT JOIN walks USING (lsoa_code)
QUALIFY row_number() OVER (PARTITION BY lsoa_code ORDER BY hops, force_code) = 1
