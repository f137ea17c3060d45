"""Relational operators: projection, joins, ordering and partitioning."""
