"""Profile and clean an arbitrary CSV file with an inferred schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.schema import category_columns, numeric_columns
from tablewright.operators.charts.boxes import box_stats
from tablewright.operators.charts.histograms import histograms
from tablewright.operators.cleaning.missing import (
    DEFAULT_THRESHOLDS,
    CompletenessStats,
    CompletenessThresholds,
    drop_incomplete,
    drop_sparse,
)
from tablewright.operators.profiling.frequencies import value_counts
from tablewright.operators.profiling.overview import DESCRIBE_SCHEMA, describe_rows
from tablewright.operators.profiling.summary import TableProfile
from tablewright.operators.statistics.columnwise import Stats
from tablewright.operators.statistics.quantiles import Distributions
from tablewright.registry import job
from tablewright.sources.delimited import read_csv_with_inferred_schema
from tablewright.sources.outputs import deliver
from tablewright.workspace import run_concurrently, create_small_df, stage

HISTOGRAM_BINS = 5

_PROFILE_SCHEMA = f"""stage string, column_name string, kind string,
    n_rows bigint, n_missing bigint, n_distinct bigint, {DESCRIBE_SCHEMA}"""


@job
def clean_csv(
    spark: SparkSession,
    csv_path: str,
    column_share: float = DEFAULT_THRESHOLDS.column_share,
    row_share: float = DEFAULT_THRESHOLDS.row_share,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile a CSV file as read, after applying null thresholds, and with only complete rows.

    Numeric columns report the mean, standard deviation, min/max and exact quartiles; text columns
    report a distinct count. The file is staged as Parquet once so that each pass can prune columns.
    """
    raw_df = stage(read_csv_with_inferred_schema(spark, csv_path))
    raw_profile = TableProfile(raw_df)
    cleaned_df = drop_sparse(
        raw_df, CompletenessThresholds(column_share, row_share), fill=raw_profile.fill
    )
    complete_df = drop_incomplete(cleaned_df)
    if output_dir:
        histograms_df = histograms(complete_df, bins=HISTOGRAM_BINS)
        charts = {"boxes": box_stats(complete_df), "histograms": histograms_df}
        deliver(
            output_dir,
            before=raw_profile,
            cleaned=cleaned_df,
            complete_cases=complete_df,
            **charts,
        )
    profile_tasks = [
        partial(_build_profile_rows, "raw", raw_df, raw_profile.fill),
        lambda: _build_profile_rows(
            "cleaned", cleaned_df, CompletenessStats.of(cleaned_df)
        ),
        lambda: _build_profile_rows(
            "complete", complete_df, CompletenessStats.of(complete_df)
        ),
    ]
    rows = [
        row for profile in run_concurrently(spark, profile_tasks) for row in profile
    ]
    return create_small_df(spark, rows, _PROFILE_SCHEMA)


def _build_profile_rows(
    name: str, table: DataFrame, fill: CompletenessStats
) -> list[Stats]:
    numeric_stats = describe_rows(Distributions(table, numeric_columns(table)))
    distinct_counts = dict(value_counts(table).groupBy("column_name").count().collect())
    text_stats = [
        {"column_name": c, "n_distinct": distinct_counts.get(c, 0)}
        for c in category_columns(table)
    ]
    return [
        {"stage": name, "kind": kind, "n_rows": fill.n_rows, **row}
        | {"n_missing": fill.missing[row["column_name"]]}
        for kind, rows in {"number": numeric_stats, "text": text_stats}.items()
        for row in rows
    ]
