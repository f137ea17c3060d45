"""Compute multiple charts, as one table per chart or as a single long-format report."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import col, named, number, quote_identifiers
from tablewright.operators.charts.boxes import grouped_box_stats
from tablewright.operators.charts.density import grouped_density
from tablewright.operators.charts.grids import pair_grid, scatter_grid
from tablewright.operators.charts.histograms import histograms
from tablewright.operators.profiling.frequencies import (
    grouped_value_counts,
    value_counts,
)
from tablewright.operators.profiling.overview import describe
from tablewright.operators.statistics.columnwise import compute_column_ranges
from tablewright.sources.outputs import deliver
from tablewright.workspace import run_concurrently, materialize

_FIVE_NUMBER_SUMMARY = ("min_value", "q1", "median", "q3", "max_value")

# The report columns that position a value in its chart, with their types.
_POSITION_COLUMN_TYPES = {
    "panel": "string",
    "series": "string",
    "x": "double",
    "y": "double",
}


class ChartSpec(NamedTuple):
    """Defines how to compute a chart's table and how its columns map to the report's columns."""

    kind: str
    plan: Callable[[], DataFrame]
    measures: Sequence[str] = ("n",)
    panel: str | None = None
    series: str | None = None
    x: str | None = None
    y: str | None = None

    def compute(self) -> DataFrame:
        return materialize(self.plan())


class ChartFactory:
    """Builds chart specs for one table, using the same axis range for each measure in all charts."""

    def __init__(self, df: DataFrame, measures: Sequence[str]) -> None:
        self._df = df
        self._extremes = compute_column_ranges(df, measures)

    def bars(self, columns: Sequence[str]) -> ChartSpec:
        """Define a bar chart of value counts, with one panel per categorical column."""
        plan = partial(value_counts, self._df, columns)
        return ChartSpec("bars", plan, panel="column_name", series="value")

    def histograms(self, columns: Sequence[str]) -> ChartSpec:
        """Define a ten-bin histogram, with one panel per measure."""
        plan = partial(histograms, self._df, columns, extremes=self._extremes)
        return ChartSpec(
            "histogram", plan, ("n", "upper_edge"), panel="column_name", x="lower_edge"
        )

    def statistics(self, columns: Sequence[str]) -> ChartSpec:
        """Define summary statistics for each measure, used to caption the other charts."""
        stat_columns = ("n", "mean", "std", *_FIVE_NUMBER_SUMMARY)
        return ChartSpec(
            "statistics",
            partial(describe, self._df, columns),
            stat_columns,
            "column_name",
        )

    def boxes(self, column: str, by: str) -> ChartSpec:
        """Define a box plot with one box per group."""
        stat_columns = (
            "n",
            *_FIVE_NUMBER_SUMMARY,
            "whisker_low",
            "whisker_high",
            "n_outliers",
        )
        return ChartSpec(
            "box",
            partial(grouped_box_stats, self._df, column, by),
            stat_columns,
            series=by,
        )

    def violins(self, column: str, by: str) -> ChartSpec:
        """Define a violin plot with one density curve per group."""
        plan = partial(grouped_density, self._df, column, by)
        return ChartSpec("violin", plan, ("density",), series=by, x="x")

    def swarms(self, column: str, by: str) -> ChartSpec:
        """Define a swarm plot from the row count at each value, per group."""
        plan = partial(grouped_value_counts, self._df, column, by)
        return ChartSpec("swarm", plan, series=by, x=column)

    def scatter(
        self,
        x: str,
        y: str,
        facet: str | None = None,
        colour: str | None = None,
        shade: str | None = None,
    ) -> ChartSpec:
        """Define a binned scatter plot: a panel per ``facet``, a series per ``colour``, and mean ``shade``."""
        by = [column for column in (facet, colour) if column]
        means = {f"mean_{shade}": F.avg(number(shade))} if shade else {}
        plan = partial(
            scatter_grid, self._df, x, y, by, extremes=self._extremes, **means
        )
        kind = "facets" if facet else "scatter"
        return ChartSpec(kind, plan, ("n", *means), facet, colour, "x_lower", "y_lower")

    def pairs(self, columns: Sequence[str]) -> ChartSpec:
        """Define a corner pair plot: panel and series name the two columns, ``x`` and ``y`` their bins."""
        plan = partial(pair_grid, self._df, columns, extremes=self._extremes)
        return ChartSpec("pairs", plan, ("n",), "col_x", "col_y", "x_bin", "y_bin")


class ChartCollection:
    """A collection of named charts whose ``tables`` are computed eagerly and concurrently."""

    def __init__(self, spark: SparkSession, charts: Mapping[str, ChartSpec]) -> None:
        self._charts = charts
        self.tables = dict(
            zip(charts, run_concurrently(spark, [c.compute for c in charts.values()]))
        )

    def report(self) -> DataFrame:
        """Union all charts in long format, for a dashboard that reads every chart from one table.

        Each row holds one ``value``, named by ``measure``. ``chart`` and ``kind`` identify the
        chart, and ``panel``, ``series``, ``x`` and ``y`` give the position within it.
        """
        return reduce(DataFrame.union, map(self._as_rows, self._charts))

    def save(self, path: str) -> None:
        """Write each chart's table under ``path``."""
        deliver(path, **self.tables)

    def _as_rows(self, name: str) -> DataFrame:
        chart = self._charts[name]
        source_columns = {
            position: getattr(chart, position) for position in _POSITION_COLUMN_TYPES
        }
        position_columns = {
            position: (col(source) if source else F.lit(None)).cast(
                _POSITION_COLUMN_TYPES[position]
            )
            for position, source in source_columns.items()
        }
        values = F.array(*quote_identifiers(chart.measures)).cast("array<double>")
        measure_map = F.map_from_arrays(F.lit(list(chart.measures)), values)
        return self.tables[name].select(
            *named(chart=F.lit(name), kind=F.lit(chart.kind), **position_columns),
            F.explode(measure_map).alias("measure", "value"),
        )
