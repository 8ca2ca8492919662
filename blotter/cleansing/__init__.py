"""Jobs that transform raw tables into clean zone tables."""
