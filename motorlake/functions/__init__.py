"""Column expressions composed from Spark built-in functions. None of them raises on malformed input."""
