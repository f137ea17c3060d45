"""Profile the extract and remove nulls, duplicates and outliers from it and the properties."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.schema import numeric_columns
from tablewright.operators.charts.boxes import box_stats
from tablewright.operators.charts.histograms import histograms
from tablewright.operators.cleaning.duplicates import drop_duplicates
from tablewright.operators.cleaning.missing import (
    CompletenessThresholds,
    drop_incomplete,
    drop_sparse,
)
from tablewright.operators.cleaning.outliers import (
    INNER_FENCE,
    OUTER_FENCE,
    trim_outliers,
    find_upper_outliers,
)
from tablewright.operators.profiling.gaps import MissingPatterns
from tablewright.operators.profiling.summary import TableProfile
from tablewright.operators.relational.projection import align_to_schema
from tablewright.plans.properties.columns import (
    MEASURES,
    PARCEL_ID,
    SIZE_AND_VALUE_COLUMNS,
)
from tablewright.plans.properties.extract import property_acquire, load_cached_extract
from tablewright.registry import job
from tablewright.sources.catalog import PROPERTIES, read_table
from tablewright.sources.outputs import deliver, report_shapes
from tablewright.workspace import run_concurrently, stage

COMPLETENESS_THRESHOLDS = CompletenessThresholds(column_share=0.5, row_share=0.5)

# Numeric columns in the extract that are excluded from distribution charts.
NON_CHARTED_COLUMNS = {"fips", "year_built"}
PROFILE_BINS = 5


class CleanExtract(NamedTuple):
    """The cleaned table, with only the retained columns, and a profile of the raw extract."""

    clean: DataFrame
    before: TableProfile


def clean_extract(extract: DataFrame) -> CleanExtract:
    """Drop columns and then rows that are less than 50% complete, then deduplicate the rows."""
    raw_profile = TableProfile(extract)
    filtered_df = drop_sparse(extract, COMPLETENESS_THRESHOLDS, fill=raw_profile.fill)
    return CleanExtract(drop_duplicates(filtered_df), raw_profile)


@job
def property_wrangle_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one deduplicated table from the source tables, dropping sparse columns and rows.

    The returned DataFrame keeps the extract's schema, with nulls in the dropped columns. The
    written table omits those columns. A profile of the raw extract is also written.
    """
    extract = stage(property_acquire(spark, data_dir))
    result = clean_extract(extract)
    deliver(output_dir, clean=result.clean, before=result.before)
    return align_to_schema(result.clean, extract.schema)


@job
def property_summary_report(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile the cached extract: completeness, statistics, value counts, bins and nulls per row.

    Also writes a preview, the column list, each row's null count, and the shape of the table
    after applying the default completeness thresholds.
    """
    profile = TableProfile(_stage_cached_extract(spark, data_dir, cache_dir))
    report = profile.report
    completeness_after = profile.gaps.fill_after()
    shapes = report_shapes(
        spark,
        after_null_thresholds=(
            completeness_after.n_rows,
            len(completeness_after.non_null),
        ),
    )
    deliver(output_dir, summary=profile, shapes=shapes)
    return report


@job
def property_missing_before_after(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare the cached extract's nulls per column before and after the default thresholds."""
    extract = load_cached_extract(spark, data_dir, cache_dir).rows
    missing_patterns = MissingPatterns(extract)
    deliver(output_dir, clean=drop_sparse(extract, fill=missing_patterns.fill))
    return missing_patterns.before_and_after()


@job
def property_complete_case_profile(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute box plot statistics and a five-bin histogram per measure, using complete rows only.

    Columns less than 50% complete are dropped first; otherwise almost no rows would be complete.
    """
    complete_df = drop_incomplete(
        drop_sparse(_stage_cached_extract(spark, data_dir, cache_dir))
    )
    deliver(output_dir, complete_cases=complete_df)
    chart_cols = [
        name for name in numeric_columns(complete_df) if name not in NON_CHARTED_COLUMNS
    ]
    stats_df = box_stats(complete_df, chart_cols)
    value_ranges = {
        row.column_name: (row.min_value, row.max_value)
        for row in stats_df.collect()
        if row.n
    }
    histogram_df = histograms(complete_df, chart_cols, PROFILE_BINS, value_ranges)
    bin_indices = list(range(PROFILE_BINS))
    bin_counts = histogram_df.groupBy("column_name").pivot("bin", bin_indices).sum("n")
    return stats_df.join(
        bin_counts.toDF("column_name", *(f"bin_{i}" for i in bin_indices)),
        "column_name",
    )


@job
def outlier_fences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim property outliers using inner and outer IQR fences, and report what each step removes."""
    properties = read_table(spark, data_dir, PROPERTIES)

    def trim_and_report(fence_kind: str, k: float) -> DataFrame:
        result = trim_outliers(properties, SIZE_AND_VALUE_COLUMNS, k)
        deliver(output_dir, **{fence_kind: result.rows})
        return (
            result.report().select(F.lit(fence_kind).alias("fence_kind"), "*").drop("n")
        )

    tasks = [
        partial(trim_and_report, "inner", INNER_FENCE),
        partial(trim_and_report, "outer", OUTER_FENCE),
    ]
    inner_report, outer_report = run_concurrently(spark, tasks)
    return inner_report.union(outer_report)


@job
def add_outlier_columns(
    spark: SparkSession,
    data_dir: str,
    k: float = INNER_FENCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each property's distance above the upper fence for every measure."""
    properties = read_table(spark, data_dir, PROPERTIES)
    distances_df = find_upper_outliers(properties, MEASURES, k).with_distances()
    deliver(output_dir, properties=distances_df)
    return distances_df.select(PARCEL_ID, *(f"{name}_outliers" for name in MEASURES))


def _stage_cached_extract(
    spark: SparkSession, data_dir: str, cache_dir: str | None
) -> DataFrame:
    """Stage the cached extract as Parquet, since callers scan subsets of its columns repeatedly."""
    return stage(load_cached_extract(spark, data_dir, cache_dir).rows)
