"""Jobs over a folder of source tables: each takes (spark, root) and returns a DataFrame."""
