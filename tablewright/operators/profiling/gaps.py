"""Missing-value counts by column and by row."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnNames, known, named, quote_identifiers
from tablewright.functions.schema import fields_except
from tablewright.operators.cleaning.missing import (
    DEFAULT_THRESHOLDS,
    CompletenessStats,
    CompletenessThresholds,
)
from tablewright.operators.relational.ordering import descending
from tablewright.workspace import materialize, create_small_df

_MISSING_BY_COLUMN_SCHEMA = """column_name string,
    num_rows_missing bigint, percent_rows_missing double, position int"""

_MISSING_COMPARISON_SCHEMA = """column_name string, kept boolean,
    rows_before bigint, missing_before bigint, percent_before double,
    rows_after bigint, missing_after bigint, percent_after double"""


def missing_counts(df: DataFrame, key: ColumnNames = ()) -> DataFrame:
    """Return ``n_rows`` and the count and percentage of missing values for each non-key column.

    Uses a single aggregation, so it also works on a streaming DataFrame.
    """
    fields = fields_except(df, key)
    names = F.lit([f.name for f in fields])
    counts = F.array(*(F.count(known(f)) for f in fields))
    missing = F.col("n_rows") - F.col("non_null")
    metrics = named(
        num_rows_missing=missing,
        percent_rows_missing=F.try_divide(100.0 * missing, "n_rows"),
    )
    return (
        df.agg(*named(n_rows=F.count("*"), counts=F.map_from_arrays(names, counts)))
        .select(F.explode("counts").alias("column_name", "non_null"), "n_rows")
        .select("column_name", "n_rows", *metrics)
    )


def nulls_by_col(
    df: DataFrame, key: ColumnNames = (), completeness: CompletenessStats | None = None
) -> DataFrame:
    """Count missing values per column, with ``position`` 1 for the column missing the most.

    Pass precomputed ``completeness`` stats to avoid scanning the table.
    """
    completeness = (
        completeness.without(key) if completeness else CompletenessStats.of(df, key)
    )
    ranked = sorted(completeness.missing.items(), key=lambda item: (-item[1], item[0]))
    rows = [
        {
            "column_name": name,
            "num_rows_missing": missing,
            "percent_rows_missing": (
                100 * missing / completeness.n_rows if completeness.n_rows else None
            ),
            "position": position,
        }
        for position, (name, missing) in enumerate(ranked, start=1)
    ]
    return create_small_df(df.sparkSession, rows, _MISSING_BY_COLUMN_SCHEMA)


def nulls_by_row(df: DataFrame, key: ColumnNames = ()) -> DataFrame:
    """Count missing values per row, highest first, alongside the key (or all columns if no key)."""
    null_flags = [
        F.isnull(known(field)).cast("int") for field in fields_except(df, key)
    ]
    percent = F.try_divide(100.0 * F.col("num_cols_missing"), F.lit(len(null_flags)))
    counts_df = df.select(
        *quote_identifiers(key or df.columns),
        _balanced_sum(null_flags).alias("num_cols_missing"),
    )
    if key:
        # A sort samples its input first. Shuffling these few columns avoids a second table scan.
        counts_df = counts_df.repartition(*quote_identifiers(key))
    # Most rows share a few counts; a secondary sort key spreads each count across many tasks.
    order = [
        descending("num_cols_missing"),
        *(quote_identifiers(key) or [F.spark_partition_id()]),
    ]
    return counts_df.orderBy(*order).withColumn("percent_cols_missing", percent)


class MissingPatterns:
    """Row counts for each missing-value pattern across the non-key columns.

    Missing values tend to co-occur, so there are usually few patterns. They are counted in one
    pass, and all missing-value statistics are then derived without rescanning the table.
    """

    def __init__(self, df: DataFrame, key: ColumnNames = ()) -> None:
        fields = fields_except(df, key)
        self._columns = [field.name for field in fields]
        non_null_flags = F.array(*(F.isnotnull(known(field)) for field in fields))
        self._patterns = materialize(
            df.groupBy(non_null_flags.cast("array<boolean>").alias("filled")).count()
        )

    @cached_property
    def fill(self) -> CompletenessStats:
        """Completeness stats for the whole table."""
        return self._fill_of(self._patterns, self._columns)

    def fill_after(
        self, thresholds: CompletenessThresholds = DEFAULT_THRESHOLDS
    ) -> CompletenessStats:
        """Return completeness stats for the columns and rows that meet the thresholds."""
        retained_columns = thresholds.kept_columns(self.fill)
        is_retained = F.lit([name in retained_columns for name in self._columns])
        non_null_count = F.size(
            F.filter(
                "filled", lambda is_non_null, index: is_non_null & is_retained[index]
            )
        )
        return self._fill_of(
            self._patterns.where(
                non_null_count >= thresholds.values_per_row(len(retained_columns))
            ),
            retained_columns,
        )

    def rows_by_gaps(self) -> DataFrame:
        """Return the row count ``n`` for each number of missing values per row (``gaps``)."""
        missing_count = F.size(F.array_remove("filled", True))
        return self._patterns.groupBy(missing_count.alias("gaps")).agg(
            *named(n=F.sum("count"))
        )

    def before_and_after(
        self, thresholds: CompletenessThresholds = DEFAULT_THRESHOLDS
    ) -> DataFrame:
        """Report whether each column is kept, and its missing values before and after filtering."""
        before = self.fill
        after = self.fill_after(thresholds)
        rows = [
            {
                "column_name": name,
                "kept": name in after.non_null,
                **_compute_missing_stats(before, name, "before"),
                **_compute_missing_stats(after, name, "after"),
            }
            for name in self._columns
        ]
        return create_small_df(
            self._patterns.sparkSession, rows, _MISSING_COMPARISON_SCHEMA
        )

    def _fill_of(self, patterns: DataFrame, columns: list[str]) -> CompletenessStats:
        # Append an always-true flag to get the total row count from the same aggregation.
        flags = F.posexplode(F.array_append("filled", True)).alias("slot", "is_filled")
        non_null_df = patterns.select(flags, "count").where("is_filled")
        counts = dict(non_null_df.groupBy("slot").sum("count").collect())
        non_null = {name: counts.get(self._columns.index(name), 0) for name in columns}
        return CompletenessStats(counts.get(len(self._columns), 0), non_null)


def _compute_missing_stats(
    completeness: CompletenessStats, column: str, suffix: str
) -> dict[str, float]:
    stats = {"rows": completeness.n_rows}
    if column in completeness.non_null:
        stats["missing"] = completeness.missing[column]
        if completeness.n_rows:
            stats["percent"] = 100 * stats["missing"] / completeness.n_rows
    return {f"{name}_{suffix}": value for name, value in stats.items()}


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced tree to keep the expression shallow for wide tables."""
    if len(terms) <= 1:
        return terms[0] if terms else F.lit(0)
    middle = len(terms) // 2
    return _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
