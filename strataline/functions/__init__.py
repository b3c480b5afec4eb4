"""Column expressions composed from built-in Spark functions."""
