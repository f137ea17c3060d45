"""Full table profile, available as separate DataFrames and as one long-format report."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnNames, as_list
from tablewright.functions.schema import category_columns, numeric_columns
from tablewright.operators.charts.histograms import binned_counts
from tablewright.operators.cleaning.missing import CompletenessStats
from tablewright.operators.profiling.frequencies import value_counts
from tablewright.operators.profiling.gaps import (
    MissingPatterns,
    nulls_by_col,
    nulls_by_row,
)
from tablewright.operators.profiling.overview import describe_rows, table_info
from tablewright.operators.relational.ordering import ascending
from tablewright.operators.statistics.quantiles import Distributions
from tablewright.sources.outputs import deliver
from tablewright.workspace import run_concurrently, create_small_df

PREVIEW_ROWS = 3
BINS = 10

_REPORT_SCHEMA = {
    "section": "string",
    "column_name": "string",
    "item": "string",
    "value": "double",
}
_STATISTICS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")

_ReportRow = tuple[str, str, str, float | None]


class TableProfile:
    """A table profile whose components are computed lazily on first access.

    The input is scanned several times, so materialize it first if it is expensive to compute.
    """

    def __init__(self, df: DataFrame, key: ColumnNames = ()) -> None:
        self._df = df
        self._key = as_list(key)

    @property
    def preview(self) -> DataFrame:
        """The first few rows, ordered by the key if there is one."""
        ordered_df = (
            self._df.orderBy(*map(ascending, self._key)) if self._key else self._df
        )
        return ordered_df.limit(PREVIEW_ROWS)

    @cached_property
    def fill(self) -> CompletenessStats:
        """Completeness stats for all columns, including the key."""
        return CompletenessStats.of(self._df)

    @cached_property
    def gaps(self) -> MissingPatterns:
        """Missing-value patterns of the non-key columns."""
        return MissingPatterns(self._df, self._key)

    @cached_property
    def report(self) -> DataFrame:
        """All metrics as rows of ``section``, ``column_name``, ``item`` and ``value``.

        ``info`` holds per-column completeness, ``describe`` and ``bins`` the summary statistics and
        ten-bin histograms of numeric columns, ``values`` the value counts of categorical columns,
        and ``row_nulls`` the row count for each number of missing values per row.
        """
        spark = self._df.sparkSession
        tasks = [
            lambda: self.gaps,
            lambda: list(self._fill_lines()),
            self._measure_lines,
        ]
        missing_patterns, *row_groups = run_concurrently(spark, tasks)
        rows = [dict(zip(_REPORT_SCHEMA, row)) for group in row_groups for row in group]
        value_counts_df = value_counts(
            self._df, category_columns(self._df, exclude=self._key)
        )
        row_nulls = [F.lit("row_nulls"), F.lit("*"), F.col("gaps").cast("string"), "n"]
        return (
            create_small_df(
                spark, rows, ", ".join(map(" ".join, _REPORT_SCHEMA.items()))
            )
            .union(value_counts_df.select(F.lit("values"), "*"))
            .union(missing_patterns.rows_by_gaps().select(*row_nulls))
        )

    def save(self, path: str) -> None:
        """Write the report and its supplementary tables under ``path``."""
        deliver(
            path,
            report=self.report,
            preview=self.preview,
            columns=table_info(self._df, self._key, self.fill),
            nulls_by_col=nulls_by_col(self._df, self._key, self.fill),
            nulls_by_row=nulls_by_row(self._df, self._key),
        )

    def _fill_lines(self) -> Iterator[_ReportRow]:
        n_rows, non_null = self.fill.without(self._key)
        for name, count in non_null.items():
            missing = n_rows - count
            yield "info", name, "non_null", count
            yield "info", name, "missing", missing
            yield "info", name, "percent_missing", (
                100 * missing / n_rows if n_rows else None
            )

    def _measure_lines(self) -> list[_ReportRow]:
        distributions = Distributions(
            self._df, numeric_columns(self._df, exclude=self._key)
        )
        tasks = [
            partial(describe_rows, distributions),
            partial(self._bin_counts, distributions),
        ]
        column_stats, bin_counts = run_concurrently(self._df.sparkSession, tasks)
        stat_rows = [
            ("describe", row["column_name"], stat.removesuffix("_value"), row[stat])
            for row in column_stats
            for stat in _STATISTICS
        ]
        return stat_rows + [
            ("bins", name, str(bin_index), n) for name, bin_index, n in bin_counts
        ]

    def _bin_counts(self, distributions: Distributions) -> list[tuple[str, int, int]]:
        non_constant_columns = [
            name for name, (low, high) in distributions.extremes.items() if low < high
        ]
        counts_df = binned_counts(
            self._df, non_constant_columns, BINS, distributions.extremes
        )
        # A constant column falls on the middle bin edge, where rounding could put it in either bin.
        constant_bins = [
            (
                name,
                bin_index,
                distributions.counts[name] if bin_index == (BINS - 1) // 2 else 0,
            )
            for name in distributions.extremes
            if name not in non_constant_columns
            for bin_index in range(BINS)
        ]
        return [*counts_df.select("column_name", "bin", "n").collect(), *constant_bins]
