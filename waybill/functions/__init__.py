"""Column expressions and aggregate helpers built from Spark's own functions."""
