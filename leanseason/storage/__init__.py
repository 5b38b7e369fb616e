"""Writing results: atomic Parquet commits, catalog views and file exports."""
