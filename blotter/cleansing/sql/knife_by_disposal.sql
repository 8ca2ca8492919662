SELECT * EXCLUDE (minor, adult) FROM knife_by_quarter
