"""Column expressions: time buckets, percentages, null-safe change tests, run stamps."""
