"""Histogram cells for ranking values without sorting them.

Cumulative counts over a column's cells give the range of ranks that each cell covers. The initial
cells are derived from the values' leading bits, so they need no prior scan of the data and their
number is bounded. A cell that is too coarse is split into subcells in another pass. Each pass is a
``groupBy`` whose tasks emit at most one row per cell, so frequent values do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tablewright.functions.columns import named

# With 8 bits, each integer up to 256 gets its own cell, and relative cell width is under 1%.
LEADING_BITS = 8

_DOUBLE_BITS = 53
_SAFE_MAGNITUDE = 1e290


def round_to_leading_bits(value: Column, bits: int = LEADING_BITS) -> Column:
    """Round a double to ``bits`` significant bits using Veltkamp splitting. Preserves order."""
    clamped = F.greatest(
        F.least(value, F.lit(_SAFE_MAGNITUDE)), F.lit(-_SAFE_MAGNITUDE)
    )
    scaled = clamped * (2.0 ** (_DOUBLE_BITS - bits) + 1)
    return scaled - (scaled - clamped)


def cell_aggregates(value: Column) -> list[Column]:
    """Return the per-cell aggregates: count (``_size``), min (``_low``) and max (``_high``)."""
    return named(_size=F.count(value), _low=F.min(value), _high=F.max(value))


def subcell_index(value: Column, n_subcells: Column | int) -> Column:
    """Return the subcell of a value. The row must have the :func:`cell_aggregates` columns.

    Subcells have equal width, except that a cell with at most ``n_subcells`` values gets one
    subcell per distinct value, keyed by the value itself.
    """
    low = F.col("_low")
    index = F.floor(F.try_divide(value - low, F.col("_high") - low) * n_subcells)
    return F.when(F.col("_size") <= n_subcells, value).otherwise(index)


def count_preceding_values(window: WindowSpec) -> Column:
    """Count the values in all preceding cells of the same window partition."""
    return F.sum("_size").over(window.orderBy("_low")) - F.col("_size")
