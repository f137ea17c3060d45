"""Exact quantiles and ranks, correlation, and hypothesis tests."""
