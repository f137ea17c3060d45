"""Exact quantiles per group, for any number of groups of any size.

Buckets are refined as in :mod:`tablewright.operators.statistics.quantiles`, but are kept in
DataFrames because the bucket count grows with the number of groups. Window functions only run over
a group's buckets, never over its rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.cells import (
    cell_aggregates,
    round_to_leading_bits,
    subcell_index,
    count_preceding_values,
)
from tablewright.functions.columns import ColumnNames, as_list, named, quote_identifiers
from tablewright.operators.relational.joins import join_lookup
from tablewright.operators.statistics.columnwise import VALUE_COL, select_grouped_values
from tablewright.operators.statistics.quantiles import validate_probabilities
from tablewright.workspace import materialize

PARTS_PER_CELL = 65_536


def group_quantiles(
    df: DataFrame, column: str, by: ColumnNames, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with an exact quantile column for each key of ``probabilities``.

    Rows with a missing value or grouping key are excluded.
    """
    by = as_list(by)
    probability_values = [float(p) for p in probabilities.values()]
    validate_probabilities(probability_values)
    values = select_grouped_values(df, column, by).withColumn(
        "_leading", round_to_leading_bits(F.col(VALUE_COL))
    )
    is_unresolved = (F.col("_size") > 2) & (F.col("_low") < F.col("_high"))
    searches_df = materialize(_init_searches(values, by, probability_values))
    while not (unresolved_df := searches_df.where(is_unresolved)).isEmpty():
        searches_df = materialize(
            searches_df.where(~is_unresolved).unionByName(
                _narrow_searches(values, by, unresolved_df)
            )
        )
    quantile_aggregates = {
        name: F.max(F.when(F.col("_search") == index, F.col("_quantile")))
        for index, name in enumerate(probabilities)
    }
    quantiles_df = searches_df.withColumn("_quantile", _interpolate_quantile())
    return quantiles_df.groupBy(*quote_identifiers(by)).agg(
        *named(**quantile_aggregates)
    )


def _init_searches(values: DataFrame, by: list[str], wanted: list[float]) -> DataFrame:
    """Find the bucket containing the quantile's lower neighbour, per group and probability.

    ``_position`` is relative to the bucket's first value, and ``_next`` is the smallest value
    above the bucket.
    """
    group_window = Window.partitionBy(*quote_identifiers(by))
    window_columns = {
        "_n": F.sum("_size").over(group_window),
        "_before": count_preceding_values(group_window),
        "_next": F.lead("_low").over(group_window.orderBy("_low")),
    }
    return (
        values.groupBy(*quote_identifiers(by), "_leading")
        .agg(*cell_aggregates(F.col(VALUE_COL)))
        .withColumns(window_columns)
        .select("*", F.posexplode(F.lit(wanted)).alias("_search", "_probability"))
        .withColumn(
            "_position", (F.col("_n") - 1) * F.col("_probability") - F.col("_before")
        )
        .where(_contains_position())
        .drop("_n", "_before", "_probability")
    )


def _narrow_searches(
    values: DataFrame, by: list[str], searches_df: DataFrame
) -> DataFrame:
    """Narrow each search to the sub-bucket that contains its target position."""
    value = F.col(VALUE_COL)
    search_window = Window.partitionBy(*quote_identifiers(by), "_search")
    sub_bucket = subcell_index(value, PARTS_PER_CELL).alias("_part")
    window_columns = {
        "_position": F.col("_position") - count_preceding_values(search_window),
        "_next": F.coalesce(
            F.lead("_low").over(search_window.orderBy("_low")), "_next"
        ),
    }
    return (
        join_lookup(values, searches_df, ["_leading", *by])
        .where(value.between(F.col("_low"), F.col("_high")))
        .groupBy(
            *quote_identifiers(by),
            "_search",
            "_leading",
            "_position",
            "_next",
            sub_bucket,
        )
        .agg(*cell_aggregates(value))
        .withColumns(window_columns)
        .where(_contains_position())
        .drop("_part")
    )


def _contains_position() -> Column:
    return (F.col("_position") >= 0) & (F.col("_position") < F.col("_size"))


def _interpolate_quantile() -> Column:
    """Interpolate the quantile from a bucket with at most two values, or only equal values."""
    position = F.col("_position")
    low = F.col("_low")
    high = F.col("_high")
    fraction = position % 1
    is_last = position >= F.col("_size") - 1
    lower = F.when(is_last, high).otherwise(low)
    upper = F.when(is_last & (fraction > 0), F.col("_next")).otherwise(high)
    return F.least(lower + (upper - lower) * fraction, upper)
