"""Column expressions for raw text, numbers and periods, using only Spark built-in functions."""
