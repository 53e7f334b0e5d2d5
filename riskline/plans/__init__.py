"""End-to-end jobs over the input tables: each takes (spark, base_dir) and returns a DataFrame."""
