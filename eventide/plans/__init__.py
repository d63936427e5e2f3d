"""End-to-end jobs over the raw tables; each query function takes (spark, tables_dir)."""
