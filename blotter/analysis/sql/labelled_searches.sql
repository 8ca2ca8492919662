-- Timed searches whose outcome has exactly one flag.
SELECT searched_at, search_type, object_of_search, age_range, legislation, actioned
FROM clean_searches JOIN (
    SELECT label, min(target) = '1' AS actioned FROM label_targets WHERE map_name = 'outcome' GROUP BY label HAVING count(*) = 1
) ON label = lower(rtrim(coalesce(outcome, 'NULL'), ' '))
WHERE searched_at IS NOT NULL
