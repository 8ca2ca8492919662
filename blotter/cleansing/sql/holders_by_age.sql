SELECT release_id, row_no, year, region, force_name, COLUMNS('_\d+_') FROM certificate_holders
