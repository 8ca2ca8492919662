-- Per sheet, release and year, each label's figure, without the air weapons.
WITH firearm_rows AS (
    SELECT release_id, sheet, row_no FROM sheet_rows WHERE row_no > 0
    QUALIFY sheet = 'firearm_location' OR row_number() OVER (PARTITION BY release_id, sheet ORDER BY row_no)
        <= CASE sheet WHEN 'firearm_injury' THEN 10 WHEN 'firearm_offence' THEN 17 END
), sums AS (
    SELECT sheet, release_id, year, coalesce(lower(rtrim(label, ' ')), '') AS name, trunc(fsum(figure))::BIGINT AS total
    FROM sheet_period_cells JOIN firearm_rows USING (release_id, sheet, row_no)
    WHERE figure IS NOT NULL
    GROUP BY ALL
)
SELECT sheet, release_id, year, map(list(name), list(total)) AS total FROM sums GROUP BY sheet, release_id, year
