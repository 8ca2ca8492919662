SELECT release_id, row_no, year, quarter, minor, adult FROM knife_by_quarter
