"""Feature engineering: dataset splitting, imputation, scaling and encoding."""
