"""Data profiling: column types, summary statistics, value frequencies and missing values."""
