"""Pseudonymize personally identifiable information (PII) with realistic surrogates."""
