SELECT release_id, row_no, year, force_code, force_name, cells.figure AS seizures
FROM seizure_rows JOIN sheet_period_cells cells USING (release_id, sheet, row_no)
WHERE sheet = 'seizures_year'
