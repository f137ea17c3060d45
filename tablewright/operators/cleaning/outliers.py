"""Outlier detection with Tukey's fences, set ``k`` interquartile ranges beyond the quartiles."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnNames, as_list, double, named, number
from tablewright.operators.profiling.overview import DESCRIBE_SCHEMA, describe_rows
from tablewright.operators.relational.projection import derive_columns
from tablewright.operators.statistics.quantiles import Distributions
from tablewright.workspace import create_small_df

log = logging.getLogger(__name__)

INNER_FENCE = 1.5
OUTER_FENCE = 3.0

_TRIM_REPORT_SCHEMA = """step int, column_name string, rows_in bigint, n bigint, q1 double, q3 double,
    lower_fence double, upper_fence double,
    n_missing bigint, n_low bigint, n_high bigint, rows_out bigint"""


@dataclass(frozen=True)
class Fences:
    """Tukey's fences for a column with ``n`` values. Quartiles and fences are ``None`` if empty."""

    column: str
    n: int
    q1: float | None
    q3: float | None
    k: float

    @property
    def lower(self) -> float | None:
        return self.q1 - self.k * (self.q3 - self.q1) if self.n else None

    @property
    def upper(self) -> float | None:
        return self.q3 + self.k * (self.q3 - self.q1) if self.n else None

    @property
    def strictly_inside(self) -> Column:
        """A predicate matching non-missing values strictly between the fences."""
        value = number(self.column)
        return (value > double(self.lower)) & (value < double(self.upper))

    @property
    def excess(self) -> Column:
        """A value's distance above the upper fence: 0 if at or below it, null if missing."""
        value = number(self.column)
        fence = double(self.upper)
        return F.when(value <= fence, 0.0).otherwise(value - fence)


def compute_fences(
    df: DataFrame,
    columns: ColumnNames | None = None,
    k: float = INNER_FENCE,
    rank_error: float = 0,
) -> list[Fences]:
    """Compute the fences of each column (default: all measure columns) over the whole table."""
    distributions = Distributions(df, columns, rank_error)
    quartiles = distributions.quantiles([0.25, 0.75])
    return [
        Fences(name, n, *quartiles[name], k) for name, n in distributions.counts.items()
    ]


@dataclass(frozen=True)
class TrimResult:
    """The result of :func:`trim_outliers`: the retained ``rows`` and the fences of each step."""

    source: DataFrame
    rows: DataFrame
    fences: Sequence[Fences]

    def report(self) -> DataFrame:
        """Return one row per step with its fences and dropped-row counts, computed in one pass."""
        is_retained, count_exprs = F.lit(True), []
        for fences in self.fences:
            is_low = is_retained & (number(fences.column) <= double(fences.lower))
            is_retained = is_retained & fences.strictly_inside
            count_exprs.append(F.array(F.count_if(is_low), F.count_if(is_retained)))
        rows_in, *step_counts = self.source.agg(F.count("*"), *count_exprs).first()
        report = []
        for step, (fences, (n_low, rows_out)) in enumerate(
            zip(self.fences, step_counts), start=1
        ):
            report.append(
                {
                    "step": step,
                    "column_name": fences.column,
                    "rows_in": rows_in,
                    "n": fences.n,
                    "q1": fences.q1,
                    "q3": fences.q3,
                    "lower_fence": fences.lower,
                    "upper_fence": fences.upper,
                    "n_missing": rows_in - fences.n,
                    "n_low": n_low,
                    "n_high": fences.n - n_low - rows_out,
                    "rows_out": rows_out,
                }
            )
            rows_in = rows_out
        return create_small_df(self.source.sparkSession, report, _TRIM_REPORT_SCHEMA)


def trim_outliers(
    df: DataFrame, columns: ColumnNames, k: float = INNER_FENCE, rank_error: float = 0
) -> TrimResult:
    """Keep the rows strictly inside the fences, filtering one column at a time.

    Each column's quartiles are computed after the earlier columns' filters, so column order
    matters. Rows with a missing value are dropped, and an IQR of zero drops every row. The fences
    are applied as plain filters, so the retained rows are never shuffled. A positive ``rank_error``
    allows approximate quartiles, which usually take one pass per column.
    """
    filtered_df, step_fences = df, []
    for column in as_list(columns):
        (fences,) = compute_fences(filtered_df, column, k, rank_error)
        log.info("keeping %s between %s and %s", column, fences.lower, fences.upper)
        step_fences.append(fences)
        filtered_df = filtered_df.where(fences.strictly_inside)
    return TrimResult(df, filtered_df, step_fences)


@dataclass(frozen=True)
class UpperOutliers:
    """A table and the upper fences of its measure columns."""

    source: DataFrame
    fences: Sequence[Fences]

    def with_distances(self, suffix: str = "_outliers") -> DataFrame:
        """Append one column per measure with its distance above the upper fence, or 0."""
        return derive_columns(
            self.source, {f.column + suffix: f.excess for f in self.fences}
        )

    def report(self) -> DataFrame:
        """Return each measure's ``upper_fence``, ``n_outliers`` and outlier distance statistics."""
        distances = {
            fences.column: F.nullif(fences.excess, F.lit(0.0)) for fences in self.fences
        }
        distance_stats = describe_rows(
            Distributions(self.source.select(*named(**distances)))
        )
        rows = [
            {**row, "upper_fence": fences.upper, "n_outliers": row["n"]}
            for fences, row in zip(self.fences, distance_stats)
        ]
        schema = f"column_name string, upper_fence double, n_outliers bigint, {DESCRIBE_SCHEMA}"
        return create_small_df(self.source.sparkSession, rows, schema)


def find_upper_outliers(
    df: DataFrame, columns: ColumnNames | None = None, k: float = INNER_FENCE
) -> UpperOutliers:
    """Compute the upper fence of each column (default: all measure columns)."""
    return UpperOutliers(df, compute_fences(df, columns, k))
