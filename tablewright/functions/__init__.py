"""Shared column expressions and schema inspection helpers.

Nothing in this package triggers a Spark job.
"""
