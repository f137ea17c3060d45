"""Dispersion aggregates that return exactly zero for constant input.

Spark's built-in variance can leave a small rounding error when merging partial aggregates of a
constant column. Many statistics are undefined at zero variance, so that error would be amplified
into a huge value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def variance(value: Column) -> Column:
    """Return the population variance, or null if there are no values."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))


def sum_squared_deviations(value: Column) -> Column:
    """Return the sum of squared deviations from the mean, or null if there are no values."""
    return variance(value) * F.count(value)


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation (``n - 1``), or null for fewer than two values."""
    return F.sqrt(F.try_divide(sum_squared_deviations(value), F.count(value) - 1))
