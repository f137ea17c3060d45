"""Jobs over the source tables, one package per subject area.

Each package's ``sql`` module provides independent reference queries in plain DuckDB SQL. The tests
compare job output against those queries.
"""
