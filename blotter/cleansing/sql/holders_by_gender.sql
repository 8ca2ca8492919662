SELECT release_id, row_no, year, region, force_name, COLUMNS('_(female|male|unknown)$') FROM certificate_holders
