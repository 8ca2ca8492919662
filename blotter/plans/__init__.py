"""Table dependency definitions and the entry points that build the tables."""
