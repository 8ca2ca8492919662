SELECT lsoa_code, lsoa_name, if(isfinite(COLUMNS('.*_rank')), COLUMNS('.*_rank'), NULL) AS "\0" FROM england_deprivation
