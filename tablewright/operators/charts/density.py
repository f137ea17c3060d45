"""Kernel density estimates for violin plots."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnNames, named, quote_identifiers, square
from tablewright.operators.relational.joins import join_lookup
from tablewright.operators.statistics.columnwise import VALUE_COL, select_grouped_values
from tablewright.workspace import materialize

# Densities below this are reported as 0.
MIN_DENSITY = 1e-12


def grouped_density(
    df: DataFrame, column: str, by: ColumnNames, points: int = 100, reach: float = 2.0
) -> DataFrame:
    """Compute a Gaussian KDE of ``column`` for each group with at least two distinct values.

    The bandwidth follows Scott's rule. The density is evaluated at ``points`` evenly spaced grid
    points that extend ``reach`` bandwidths beyond the group's min and max. Values are pre-aggregated
    into counts, so the kernel is evaluated once per distinct value rather than once per row.
    """
    if points < 2:
        raise ValueError(f"a curve needs at least two points, not {points}")
    group_columns = quote_identifiers(by)
    values_df = select_grouped_values(df, column, by)
    aggregates = named(
        n=F.count("*"),
        bandwidth=F.stddev_samp(VALUE_COL) * F.pow(F.count("*"), -0.2),
        _low=F.min(VALUE_COL),
        _high=F.max(VALUE_COL),
    )
    low = F.col("_low")
    high = F.col("_high")
    bandwidth = F.col("bandwidth")
    group_stats_df = materialize(
        values_df.groupBy(*group_columns).agg(*aggregates).where(low < high)
    )
    weighted_df = values_df.groupBy(*group_columns, VALUE_COL).agg(
        *named(_weight=F.count("*"))
    )

    grid_start = low - reach * bandwidth
    grid_end = high + reach * bandwidth
    kernel = F.exp(-0.5 * square((F.col("x") - F.col(VALUE_COL)) / bandwidth))
    density = F.sum(F.col("_weight") * kernel) / (
        F.col("n") * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        join_lookup(weighted_df, group_stats_df, by)
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn(
            "x", grid_start + F.col("point") * ((grid_end - grid_start) / (points - 1))
        )
        .groupBy(*group_columns, "point", "n", "bandwidth", "x")
        .agg(F.when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"))
    )
