"""Binned 2D counts for scatter plots, whose size is bounded regardless of the number of points.

One pass computes the axis ranges, unless the caller provides ``extremes``, and one counts rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.bins import Axis
from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    named,
    number,
    quote_identifiers,
    explode_rows,
)
from tablewright.operators.cleaning.missing import drop_incomplete
from tablewright.operators.statistics.columnwise import (
    ColumnRanges,
    compute_column_ranges,
)


def scatter_grid(
    df: DataFrame,
    x: str,
    y: str,
    by: ColumnNames = (),
    bins: int = 20,
    extremes: ColumnRanges | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per non-empty cell with its bins, lower edges, count ``n`` and ``aggregates``.

    The ``by`` columns define facets or colours, which all share the same axes. Rows with a missing
    value in ``x``, ``y`` or any ``by`` column are excluded.
    """
    points = drop_incomplete(df, [x, y, *as_list(by)])
    x_axis, y_axis = _build_axes(points, [x, y], bins, extremes)
    lower_edges = named(
        x_lower=x_axis.lower_edge(F.col("x_bin")),
        y_lower=y_axis.lower_edge(F.col("y_bin")),
    )
    return (
        points.withColumns({"_x": number(x), "_y": number(y)})
        .withColumns(
            {"x_bin": x_axis.index(F.col("_x")), "y_bin": y_axis.index(F.col("_y"))}
        )
        .groupBy(*quote_identifiers(by), "x_bin", "y_bin")
        .agg(*named(n=F.count("*"), **aggregates))
        .select(
            *quote_identifiers(by),
            "x_bin",
            "y_bin",
            *lower_edges,
            "n",
            *quote_identifiers(aggregates),
        )
    )


def pair_grid(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 10,
    extremes: ColumnRanges | None = None,
) -> DataFrame:
    """Return the row count of each non-empty cell in every panel of a corner pair plot.

    A panel pairs ``col_x`` with itself, which gives its histogram, or with a later column. Missing
    values are dropped pairwise, so each panel uses all rows where both of its columns are present.
    """
    bin_cols = {name: f"bin_{i}" for i, name in enumerate(columns)}
    axes = dict(zip(bin_cols.values(), _build_axes(df, columns, bins, extremes)))
    panels = explode_rows(
        {
            "col_x": F.lit(x),
            "col_y": F.lit(y),
            "x_bin": F.col(bin_cols[x]),
            "y_bin": F.col(bin_cols[y]),
        }
        for x, y in combinations_with_replacement(columns, 2)
    )
    # Pre-aggregate rows with identical bins before exploding them into one row per panel.
    return (
        df.select(*(number(name).alias(bin_col) for name, bin_col in bin_cols.items()))
        .groupBy(
            *(
                axis.index(F.col(bin_col)).alias(bin_col)
                for bin_col, axis in axes.items()
            )
        )
        .count()
        .select(panels, "count")
        .dropna()
        .groupBy("col_x", "col_y", "x_bin", "y_bin")
        .agg(*named(n=F.sum("count")))
    )


def _build_axes(
    df: DataFrame, columns: Sequence[str], bins: int, extremes: ColumnRanges | None
) -> list[Axis]:
    ranges = compute_column_ranges(df, columns) if extremes is None else extremes
    return [Axis.spanning(*ranges.get(name, (0.0, 0.0)), bins) for name in columns]
