"""Output storage: plain Parquet, JSON and CSV directories with atomic commits."""
