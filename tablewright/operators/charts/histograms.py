"""Equal-width histograms for any number of columns at once.

One pass computes the column ranges, unless the caller provides ``extremes``, and one counts rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.bins import Axis, bin_index
from tablewright.functions.columns import ColumnNames
from tablewright.functions.schema import resolve_measure_columns
from tablewright.operators.statistics.columnwise import (
    SLOT_COL,
    VALUE_COL,
    ColumnRanges,
    Stats,
    compute_column_ranges,
    lookup_by_slot,
    unpivot_numeric_columns,
)
from tablewright.workspace import create_small_df

_HISTOGRAM_SCHEMA = (
    "column_name string, bin int, lower_edge double, upper_edge double, n bigint"
)

# Extend the first right-closed bin by this fraction of the range so that it includes the minimum.
_EDGE_PADDING_FRACTION = 0.001


def histograms(
    df: DataFrame,
    columns: ColumnNames | None = None,
    bins: int = 10,
    extremes: ColumnRanges | None = None,
) -> DataFrame:
    """Return ``bins`` rows, including empty bins, for each measure column with at least one value.

    Bins are left-closed, and the last bin also includes the maximum. For a constant column, the
    range is padded by 0.5 on each side.
    """
    ranges = _resolve_ranges(df, columns, extremes)
    axes = {
        name: Axis.spanning(low, high, bins) for name, (low, high) in ranges.items()
    }
    return create_small_df(
        df.sparkSession, _count_bins(df, axes, right_closed=False), _HISTOGRAM_SCHEMA
    )


def binned_counts(
    df: DataFrame,
    columns: ColumnNames | None = None,
    bins: int = 10,
    extremes: ColumnRanges | None = None,
) -> DataFrame:
    """Return bin counts like :func:`histograms`, but with right-closed bins.

    The first edge is 0.1% of the range below the minimum. For a constant column, the range is
    instead padded by 0.1% of its value on each side.
    """
    ranges = _resolve_ranges(df, columns, extremes)
    axes = {
        name: Axis.spanning(
            low, high, bins, margin=_EDGE_PADDING_FRACTION * (abs(low) or 1)
        )
        for name, (low, high) in ranges.items()
    }
    rows = _count_bins(df, axes, right_closed=True)
    for first_bin, (low, high) in zip(rows[::bins], ranges.values()):
        first_bin["lower_edge"] -= _EDGE_PADDING_FRACTION * (high - low)
    return create_small_df(df.sparkSession, rows, _HISTOGRAM_SCHEMA)


def _resolve_ranges(
    df: DataFrame, columns: ColumnNames | None, extremes: ColumnRanges | None
) -> ColumnRanges:
    names = resolve_measure_columns(df, columns)
    if extremes is None:
        return compute_column_ranges(df, names)
    return {name: extremes[name] for name in names if name in extremes}


def _count_bins(
    df: DataFrame, axes: Mapping[str, Axis], right_closed: bool
) -> list[Stats]:
    if not axes:
        return []
    low, width = F.col("_low"), F.col("_width")
    inner_edges = [low + width * i for i in range(1, next(iter(axes.values())).bins)]
    counts_df = (
        unpivot_numeric_columns(df, list(axes))
        .withColumn("_low", lookup_by_slot([axis.low for axis in axes.values()]))
        .withColumn("_width", lookup_by_slot([axis.width for axis in axes.values()]))
        .groupBy(
            SLOT_COL,
            bin_index(F.col(VALUE_COL), inner_edges, right_closed).alias("bin"),
        )
        .count()
    )
    counts = {(slot, bin_idx): n for slot, bin_idx, n in counts_df.collect()}
    return [
        {
            "column_name": name,
            "bin": bin_idx,
            "lower_edge": lower,
            "upper_edge": upper,
            "n": counts.get((slot, bin_idx), 0),
        }
        for slot, (name, axis) in enumerate(axes.items())
        for bin_idx, (lower, upper) in enumerate(pairwise(axis.edges))
    ]
