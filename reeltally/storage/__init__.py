"""Table storage: plain Parquet folders, versioned tables and scratch space."""
