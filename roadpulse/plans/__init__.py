"""Named jobs over a folder of fleet tables: each takes (spark, tables_dir) and returns a DataFrame."""
