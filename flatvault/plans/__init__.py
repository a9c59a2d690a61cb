"""Jobs over a folder of stored tables: each takes (spark, tables_dir) and returns a DataFrame."""
