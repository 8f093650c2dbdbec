"""Column expressions for timestamps, keys, comparisons and strict parsing, using only Spark built-ins."""
