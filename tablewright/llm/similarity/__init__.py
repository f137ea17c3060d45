"""Exact Jaccard self-join on word shingles, and near-duplicate clustering based on it."""
