"""Normalise missing values and drop the columns and rows that have too many of them."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    is_floating,
    known,
    quote_identifier,
    quote_identifiers,
)
from tablewright.functions.schema import (
    fields_except,
    require_columns,
    get_string_columns,
)
from tablewright.operators.relational.projection import replace_columns, select_columns

log = logging.getLogger(__name__)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return replace_columns(df, {f.name: known(f) for f in df.schema if is_floating(f)})


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    empty_string = F.lit("")
    return replace_columns(
        df,
        {
            name: F.nullif(quote_identifier(name), empty_string)
            for name in get_string_columns(df)
        },
    )


def drop_incomplete(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all columns).

    Unlike ``dropna``, this builds predicates that Spark can push down to scans and through joins.
    """
    names = df.columns if columns is None else as_list(columns)
    require_columns(df, names)
    conditions = [f"{quote_identifier(name)} IS NOT NULL" for name in names]
    conditions += [
        f"NOT isnan({quote_identifier(name)})"
        for name in names
        if is_floating(df.schema[name])
    ]
    return df.where(" AND ".join(conditions)) if conditions else df


class CompletenessStats(NamedTuple):
    """A table's row count and the number of non-missing values in each non-key column."""

    n_rows: int
    non_null: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame, key: ColumnNames = ()) -> CompletenessStats:
        fields = fields_except(df, key)
        n_rows, *counts = df.agg(
            F.count("*"), *(F.count(known(f)) for f in fields)
        ).first()
        return cls(n_rows, {field.name: count for field, count in zip(fields, counts)})

    def without(self, key: ColumnNames) -> CompletenessStats:
        non_key_counts = {
            name: count
            for name, count in self.non_null.items()
            if name not in as_list(key)
        }
        return CompletenessStats(self.n_rows, non_key_counts)

    @property
    def missing(self) -> dict[str, int]:
        return {name: self.n_rows - count for name, count in self.non_null.items()}


@dataclass(frozen=True)
class CompletenessThresholds:
    """The minimum fraction of non-missing values required to keep a column, and then a row.

    Both are converted to counts using round-half-to-even: a threshold of 0.75 requires 4 of 6
    values but 8 of 10.
    """

    column_share: float = 0.5
    row_share: float = 0.75

    def __post_init__(self) -> None:
        if not (0 <= self.column_share <= 1 and 0 <= self.row_share <= 1):
            raise ValueError(f"shares must lie between 0 and 1: {self}")

    def kept_columns(self, fill: CompletenessStats) -> list[str]:
        """Return the columns that meet the completeness threshold."""
        min_non_null = round(self.column_share * fill.n_rows)
        return [name for name, count in fill.non_null.items() if count >= min_non_null]

    def values_per_row(self, n_columns: int) -> int:
        """Return the minimum number of non-missing values a row needs across ``n_columns``."""
        return round(self.row_share * n_columns)


DEFAULT_THRESHOLDS = CompletenessThresholds()


def drop_sparse(
    df: DataFrame,
    thresholds: CompletenessThresholds = DEFAULT_THRESHOLDS,
    key: ColumnNames = (),
    fill: CompletenessStats | None = None,
) -> DataFrame:
    """Drop sparse columns, then drop the rows that are sparse in the remaining columns.

    The ``key`` columns are always kept and do not count towards row completeness. Pass precomputed
    statistics as ``fill`` to skip the single pass over the data that computes them.
    """
    fill = fill or CompletenessStats.of(df, key)
    retained_cols = thresholds.kept_columns(fill)
    log.info("missing values in %d rows before cleaning: %s", fill.n_rows, fill.missing)
    log.info(
        "dropping the sparse columns %s",
        [c for c in fill.non_null if c not in retained_cols],
    )
    pruned_df = select_columns(
        df, [name for name in df.columns if name in [*as_list(key), *retained_cols]]
    )
    return pruned_df.dropna(
        thresh=thresholds.values_per_row(len(retained_cols)),
        subset=quote_identifiers(retained_cols),
    )
