-- What becomes of each file of a delivery once all have arrived.
WITH accepted AS (
    SELECT source_file AS file_path, count(*) AS lines
    FROM (SELECT source_file FROM delivered_street
          UNION ALL SELECT source_file FROM delivered_searches
          UNION ALL SELECT source_file FROM delivered_outcomes)
    GROUP BY source_file
), files AS (
    SELECT file_path, feed, data_lines, coalesce(lines, 0) AS accepted_lines,
           split_part(file_path, '/', 1) AS archive, split_part(file_path, '/', -1) AS file_name
    FROM feed_file_audit LEFT JOIN accepted USING (file_path)
)
SELECT file_path AS source_file,
       CASE WHEN feed IS NULL THEN 'ignored'
            WHEN accepted_lines = 0 THEN 'empty'
            WHEN archive < newest THEN 'superseded'
            ELSE 'current'
       END AS status,
       if(feed IS NULL, 0, data_lines - accepted_lines) AS rejected_lines,
       if(archive = newest, accepted_lines, 0) AS staged_rows
FROM (SELECT *, max(archive) FILTER (accepted_lines > 0) OVER (PARTITION BY file_name) AS newest FROM files)
