"""Summary statistics for box plots.

The whiskers are the most extreme values on or inside the fences, which lie ``k`` interquartile
ranges beyond the exact quartiles. Outliers lie strictly outside the fences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnNames, named, quote_identifiers
from tablewright.operators.cleaning.outliers import INNER_FENCE
from tablewright.operators.profiling.overview import QUARTILES, describe_rows
from tablewright.operators.relational.joins import join_lookup
from tablewright.operators.statistics.columnwise import (
    SLOT_COL,
    VALUE_COL,
    collect_slot_stats,
    select_grouped_values,
    lookup_by_slot,
    unpivot_numeric_columns,
)
from tablewright.operators.statistics.group_quantiles import group_quantiles
from tablewright.operators.statistics.quantiles import Distributions
from tablewright.workspace import create_small_df

_BOX_STATS_SCHEMA = """column_name string, n bigint, min_value double, q1 double, median double, q3 double,
    max_value double, whisker_low double, whisker_high double, n_outliers bigint"""


def box_stats(
    df: DataFrame, columns: ColumnNames | None = None, k: float = INNER_FENCE
) -> DataFrame:
    """Compute the min, max, quartiles, whiskers and outlier count of each measure."""
    distributions = Distributions(df, columns)
    boxes = describe_rows(distributions)
    quartiles = {
        name: lookup_by_slot([box[name] for box in boxes]) for name in ("q1", "q3")
    }
    values_df = _with_inliers(
        unpivot_numeric_columns(df, distributions.columns).withColumns(quartiles), k
    )
    whiskers = collect_slot_stats(
        values_df.groupBy(SLOT_COL).agg(*_whisker_aggregates()), len(boxes)
    )
    return create_small_df(
        df.sparkSession,
        [box | stats for box, stats in zip(boxes, whiskers)],
        _BOX_STATS_SCHEMA,
    )


def grouped_box_stats(
    df: DataFrame, column: str, by: ColumnNames, k: float = INNER_FENCE
) -> DataFrame:
    """Compute :func:`box_stats` of one column per group, for any number and size of groups."""
    aggregates = named(
        n=F.count("*"),
        min_value=F.min(VALUE_COL),
        **{name: F.first(name) for name in QUARTILES},
        max_value=F.max(VALUE_COL),
    )
    quartiles_df = group_quantiles(df, column, by, QUARTILES)
    values_df = _with_inliers(
        join_lookup(select_grouped_values(df, column, by), quartiles_df, by), k
    )
    return values_df.groupBy(*quote_identifiers(by)).agg(
        *aggregates, *_whisker_aggregates()
    )


def _with_inliers(values_df: DataFrame, k: float) -> DataFrame:
    value = F.col(VALUE_COL)
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = k * (q3 - q1)
    return values_df.withColumn(
        "_inlier", F.when(value.between(q1 - margin, q3 + margin), value)
    )


def _whisker_aggregates() -> list[Column]:
    return named(
        whisker_low=F.min("_inlier"),
        whisker_high=F.max("_inlier"),
        n_outliers=F.count("*") - F.count("_inlier"),
    )
