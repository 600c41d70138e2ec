"""Column expressions composed from Spark built-in functions. All are independent of the session time zone."""
