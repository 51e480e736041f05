"""Runnable jobs: each takes (spark, tables_dir) plus optional parameters and returns a DataFrame."""
