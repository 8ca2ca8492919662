WITH frame AS (
    SELECT year::INT AS year, (SELECT max(release_id) FROM sheet_rows) AS release_id FROM range(2005, 2018) AS years (year)
), offences AS (
    SELECT release_id, year, COLUMNS(* EXCLUDE (release_id, year)) AS "gun_offence_\0" FROM firearm_by_offence
), injuries AS (
    SELECT release_id, year, COLUMNS(* EXCLUDE (release_id, year)) AS "gun_injury_\0" FROM firearm_by_injury
), places AS (
    SELECT release_id, year, COLUMNS(* EXCLUDE (release_id, year)) AS "gun_place_\0" FROM firearm_by_location
), knife_offences AS (
    SELECT release_id, year, min(COLUMNS(* EXCLUDE (release_id, row_no, year))) AS "knife_offence_\0"
    FROM knife_by_offence GROUP BY ALL
), knife_cases AS (
    SELECT release_id, year, sum(COLUMNS(* EXCLUDE (release_id, row_no, year, quarter)))::BIGINT AS "knife_case_\0"
    FROM knife_by_quarter WHERE year BETWEEN 2008 AND 2016 GROUP BY ALL
)
SELECT * EXCLUDE (release_id)
FROM frame
LEFT JOIN offences USING (release_id, year) LEFT JOIN injuries USING (release_id, year)
LEFT JOIN places USING (release_id, year) LEFT JOIN knife_offences USING (release_id, year)
LEFT JOIN knife_cases USING (release_id, year)
