"""DuckDB reference queries for the expected output of the deterministic flower jobs."""

from __future__ import annotations

from tablewright.plans import sql_parts as parts
from tablewright.sources.catalog import FLOWERS

SPECIES_SUBSETS = f"""
    SELECT species, count(*) AS n_rows,
           avg(petal_length) AS mean_petal_length, avg(petal_width) AS mean_petal_width
    FROM {parts.table(FLOWERS)} WHERE species IS NOT NULL GROUP BY ALL"""
