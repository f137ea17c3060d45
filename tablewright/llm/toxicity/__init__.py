"""Classify text as toxic or ordinary by comparing its compressed size under two dictionaries."""
