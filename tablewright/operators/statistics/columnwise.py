"""Single-pass aggregation over many numeric columns.

Columns are unpivoted into ``(_slot, _value)`` rows, where the slot is the column's index in the
list. One small ``groupBy`` then handles any number of columns: the generated code stays small
enough for the JVM to compile, and each task reduces its rows to a few partial aggregates per
column before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    col,
    named,
    quote_identifiers,
)
from tablewright.functions.schema import require_columns
from tablewright.operators.cleaning.missing import drop_incomplete

SLOT_COL = "_slot"
VALUE_COL = "_value"

Stats = dict[str, Any]
ColumnRanges = dict[str, tuple[float, float]]


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns into one ``(_slot, _value)`` row per non-missing value."""
    require_columns(df, columns)
    if len(columns) == 1:
        return select_grouped_values(df, columns[0], by=()).select(
            F.lit(0).alias(SLOT_COL), VALUE_COL
        )
    values = F.array(*(col(name).cast("double") for name in columns)).cast(
        "array<double>"
    )
    return df.select(F.posexplode(values).alias(SLOT_COL, VALUE_COL)).dropna()


def select_grouped_values(df: DataFrame, column: str, by: ColumnNames) -> DataFrame:
    """Select the ``by`` columns and ``column`` as ``_value``, dropping rows missing any of them."""
    complete_df = drop_incomplete(df, [*as_list(by), column])
    return complete_df.select(
        *quote_identifiers(by), col(column).cast("double").alias(VALUE_COL)
    )


def lookup_by_slot(values: Sequence[float | None]) -> Column:
    """Look up each unpivoted row's entry in ``values``, which holds one entry per column."""
    return F.lit(list(values)).cast("array<double>")[F.col(SLOT_COL)]


def collect_slot_stats(
    stats_df: DataFrame, num_slots: int, slot: str = SLOT_COL
) -> list[Stats]:
    """Collect one row per slot. Absent slots default to 0 for counts and ``None`` otherwise."""
    defaults = {
        f.name: 0 if isinstance(f.dataType, LongType) else None for f in stats_df.schema
    }
    stats_by_slot = {row[slot]: row.asDict() for row in stats_df.collect()}
    return [
        stats_by_slot.get(index, defaults | {slot: index}) for index in range(num_slots)
    ]


def compute_column_stats(
    df: DataFrame, columns: Sequence[str], **aggregates: Column
) -> dict[str, Stats]:
    """Evaluate the same aggregates of ``_value`` for every column."""
    stats_df = (
        unpivot_numeric_columns(df, columns).groupBy(SLOT_COL).agg(*named(**aggregates))
    )
    return dict(zip(columns, collect_slot_stats(stats_df, len(columns))))


def compute_column_ranges(df: DataFrame, columns: Sequence[str]) -> ColumnRanges:
    """Return the min and max of each column that has at least one non-missing value."""
    column_stats = compute_column_stats(
        df, columns, low=F.min(VALUE_COL), high=F.max(VALUE_COL)
    )
    return {
        name: (stats["low"], stats["high"])
        for name, stats in column_stats.items()
        if stats["low"] is not None
    }
