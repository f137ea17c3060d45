"""Operators for handling missing values, duplicates and outliers."""
