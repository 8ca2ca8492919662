SELECT file_name, max(archive) AS archive, count(*) FILTER (survives) AS kept_rows,
       count(DISTINCT crime_id) FILTER (survives) AS crime_ids, count(*) FILTER (NOT survives) AS dropped_rows
FROM street_merge_candidates
GROUP BY file_name
