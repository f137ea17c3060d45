"""Aggregate two samples into one row of summary statistics for hypothesis testing.

For each sample, suffixed ``_a`` or ``_b``, the row has the size ``n``, the ``mean`` and the sum of
squared deviations, ``squares``. Variance tests also need the exact ``median``, plus the mean and
centred sum of squares of the absolute deviations from it, ``spread`` and ``spread_squares``.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import double, named, number, explode_rows
from tablewright.functions.moments import sum_squared_deviations
from tablewright.functions.schema import require_columns
from tablewright.operators.relational.joins import join_lookup
from tablewright.operators.relational.ordering import ascending, add_row_number
from tablewright.operators.statistics.columnwise import VALUE_COL, select_grouped_values
from tablewright.operators.statistics.group_quantiles import group_quantiles
from tablewright.operators.statistics.quantiles import Distributions
from tablewright.workspace import materialize

_ROUNDING_TOLERANCE = 4 * sys.float_info.epsilon


def two_samples(
    df: DataFrame,
    column: str,
    comparisons: Mapping[str, tuple[Column, Column]],
    with_medians: bool = False,
) -> DataFrame:
    """Compute summary statistics of ``column`` for each named ``comparison`` in a single pass.

    A comparison is a pair of filter conditions that select the rows of its two samples. If
    ``with_medians`` is set, the exact medians are computed first.
    """
    require_columns(df, column)
    value = number(column)
    sample_columns = {
        f"{side}{index}": F.when(condition, value)
        for index, conditions in enumerate(comparisons.values())
        for side, condition in zip("ab", conditions, strict=True)
    }
    samples_df = df.select(*named(**sample_columns))
    medians = Distributions(samples_df).quantiles([0.5]) if with_medians else {}

    def build_side_aggregates(side: str, index: int) -> dict[str, Column]:
        sample_col = f"{side}{index}"
        median = double(medians[sample_col][0]) if with_medians else None
        aggregates = _build_sample_aggregates(F.col(sample_col), median)
        return {f"{name}_{side}": aggregate for name, aggregate in aggregates.items()}

    return samples_df.select(
        explode_rows(
            {
                "comparison": F.lit(name),
                **build_side_aggregates("a", index),
                **build_side_aggregates("b", index),
            }
            for index, name in enumerate(comparisons)
        )
    )


def pairwise_group_stats(df: DataFrame, column: str, group: str) -> DataFrame:
    """Compute statistics of ``column``, including medians, for each pair ``group_a < group_b``.

    Each group is aggregated once, and only the aggregated rows are self-joined.
    """
    values_df = select_grouped_values(df, column, group).toDF("group", VALUE_COL)
    medians_df = group_quantiles(values_df, VALUE_COL, "group", {"_median": 0.5})
    stats_df = (
        join_lookup(values_df, medians_df, "group")
        .groupBy("group", "_median")
        .agg(*named(**_build_sample_aggregates(F.col(VALUE_COL), F.col("_median"))))
        .drop("_median")
    )
    numbered_df = add_row_number(
        materialize(stats_df), [ascending("group")], name="place"
    )
    left_df, right_df = (
        numbered_df.withColumnsRenamed(
            {name: f"{name}_{side}" for name in stats_df.columns}
        )
        for side in "ab"
    )
    preceding_row_numbers = F.explode(F.sequence(F.lit(1), F.col("place") - 1))
    right_df = right_df.where(F.col("place") > 1).withColumn(
        "place", preceding_row_numbers
    )
    return left_df.join(right_df, "place").drop("place")


def _build_sample_aggregates(value: Column, median: Column | None) -> dict[str, Column]:
    aggregates = {
        "n": F.count(value),
        "mean": F.avg(value),
        "squares": sum_squared_deviations(value),
    }
    if median is None:
        return aggregates
    abs_deviation = F.abs(value - median)
    # Equal deviations, as in any sample of size two, can differ due to rounding in the median.
    is_constant = F.max(abs_deviation) - F.min(
        abs_deviation
    ) <= _ROUNDING_TOLERANCE * F.max(F.abs(value))
    sum_squares = F.when(is_constant, 0.0).otherwise(
        sum_squared_deviations(abs_deviation)
    )
    return {
        **aggregates,
        "median": median,
        "spread": F.avg(abs_deviation),
        "spread_squares": sum_squares,
    }
