"""Table readers and writers for Parquet, CSV, SQL databases, cached copies and job outputs."""
