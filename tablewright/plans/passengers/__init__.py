"""Jobs for the passenger dataset: missing values, outliers, encoding and survival models."""
