WITH RECURSIVE hot AS (
    SELECT b.lsoa_code, count(s.lsoa_code) AS crimes
    FROM lsoa_boundaries b LEFT JOIN clean_street s ON s.lsoa_code = b.lsoa_code
    GROUP BY b.lsoa_code
    QUALIFY crimes > avg(crimes) OVER ()
), steps AS (
    SELECT lsoa_a AS here, lsoa_b AS there FROM lsoa_neighbours UNION SELECT lsoa_b, lsoa_a FROM lsoa_neighbours
), linked (lsoa_code, member) AS (
    SELECT lsoa_code, lsoa_code FROM hot
    UNION
    SELECT linked.lsoa_code, there FROM linked JOIN steps ON here = member JOIN hot ON hot.lsoa_code = there
)
SELECT linked.lsoa_code, own.crimes, min(member) AS cluster_code, count(*) AS cluster_lsoas,
       sum(other.crimes)::BIGINT AS cluster_crimes
FROM linked JOIN hot own ON own.lsoa_code = linked.lsoa_code JOIN hot other ON other.lsoa_code = member
GROUP BY ALL
