"""Fault-tolerant tables that are updated incrementally from streams."""
