"""Reports on data quality issues and the data loss they cause in the warehouse."""
