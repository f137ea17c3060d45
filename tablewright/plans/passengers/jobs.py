"""Clean, profile and encode the passenger data, and predict survival."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.schema import numeric_columns
from tablewright.functions.significance import ALPHA
from tablewright.operators.charts import boxes
from tablewright.operators.charts.histograms import histograms
from tablewright.operators.cleaning import duplicates
from tablewright.operators.cleaning.missing import (
    DEFAULT_THRESHOLDS,
    CompletenessThresholds,
    drop_sparse,
)
from tablewright.operators.cleaning.outliers import find_upper_outliers
from tablewright.operators.features.encoding import MAX_INDICATORS, IndicatorEncoder
from tablewright.operators.models import leaderboard
from tablewright.operators.profiling import gaps
from tablewright.operators.profiling.summary import TableProfile
from tablewright.operators.relational.ordering import get_row_at
from tablewright.operators.relational.projection import (
    align_to_schema,
    remove_columns,
    select_by_kind,
)
from tablewright.operators.statistics.correlation import significant_correlations
from tablewright.registry import job
from tablewright.sources.catalog import PASSENGERS, read_table
from tablewright.sources.outputs import deliver

PASSENGER_ID = "passenger_id"

# "class" and "embark_town" are redundant with other columns, and "deck" is mostly null.
DROPPED_COLUMNS = ("class", "embark_town", "deck")


class CleanPassengers(NamedTuple):
    """The cleaned table, with only the retained columns, and a profile of the raw data."""

    clean: DataFrame
    before: TableProfile


def clean_passengers(
    passengers: DataFrame,
    remove: Sequence[str] = DROPPED_COLUMNS,
    thresholds: CompletenessThresholds = DEFAULT_THRESHOLDS,
) -> CleanPassengers:
    """Drop the given columns, then sparse columns and rows. The ID counts toward completeness."""
    clean_df = drop_sparse(remove_columns(passengers, remove), thresholds)
    return CleanPassengers(clean_df, TableProfile(passengers, PASSENGER_ID))


@job
def passenger_data_prep(
    spark: SparkSession,
    data_dir: str,
    remove: Sequence[str] = DROPPED_COLUMNS,
    column_share: float = DEFAULT_THRESHOLDS.column_share,
    row_share: float = DEFAULT_THRESHOLDS.row_share,
    output_dir: str | None = None,
) -> DataFrame:
    """Drop unwanted columns, then columns and rows with too many missing values.

    Sparse columns are all null in the returned DataFrame and omitted from the written table.
    A profile of the raw data is also written.
    """
    passengers = read_table(spark, data_dir, PASSENGERS)
    result = clean_passengers(
        passengers, remove, CompletenessThresholds(column_share, row_share)
    )
    deliver(output_dir, clean=result.clean, before=result.before)
    return align_to_schema(result.clean, remove_columns(passengers, remove).schema)


@job
def passenger_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the raw data: completeness, statistics, value counts, bins and nulls per row."""
    profile = TableProfile(read_table(spark, data_dir, PASSENGERS), PASSENGER_ID)
    deliver(output_dir, summary=profile)
    return profile.report


@job
def passenger_clean_histograms(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Clean the data, then compute a histogram for each remaining numeric column."""
    clean_df = clean_passengers(read_table(spark, data_dir, PASSENGERS)).clean
    return histograms(_select_numeric_columns(clean_df), bins=bins)


@job
def passenger_clean_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the data, then compute box plot statistics per numeric column to identify outliers."""
    clean_df = clean_passengers(read_table(spark, data_dir, PASSENGERS)).clean
    return boxes.box_stats(_select_numeric_columns(clean_df)).drop(
        "min_value", "max_value"
    )


@job
def passenger_outlier_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count values above each numeric column's upper fence and summarise their distance from it."""
    passengers = read_table(spark, data_dir, PASSENGERS)
    outliers = find_upper_outliers(
        passengers, numeric_columns(passengers, exclude=PASSENGER_ID)
    )
    deliver(output_dir, passengers=outliers.with_distances(suffix="_outliers_upper"))
    return outliers.report()


@job
def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per numeric column: quartiles, whiskers and outlier count."""
    numeric_df = _select_numeric_columns(read_table(spark, data_dir, PASSENGERS))
    return boxes.box_stats(numeric_df).drop("min_value", "max_value")


@job
def nulls_by_col(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, ranked by descending count."""
    return gaps.nulls_by_col(read_table(spark, data_dir, PASSENGERS), PASSENGER_ID)


@job
def row_at_position(
    spark: SparkSession, data_dir: str, position: int = 502
) -> DataFrame:
    """Return the passenger at a zero-based position in ID order, for spot checks."""
    return get_row_at(read_table(spark, data_dir, PASSENGERS), position, PASSENGER_ID)


@job
def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records that differ only by ID, keeping the lowest ID and a record count."""
    return duplicates.drop_duplicates(
        read_table(spark, data_dir, PASSENGERS), PASSENGER_ID, "n_copies"
    )


@job
def one_hot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_levels: int = MAX_INDICATORS,
) -> DataFrame:
    """One-hot encode every string column, replacing it with a 0/1 indicator per distinct value."""
    passengers = read_table(spark, data_dir, PASSENGERS)
    encoder = IndicatorEncoder(maxLevels=max_levels).fit(passengers)
    deliver(output_dir, encoded=encoder.transform(passengers), encoder=encoder)
    return encoder.as_lists(passengers, keep=PASSENGER_ID)


@job
def significant_corr(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Return the significantly correlated pairs of numeric columns, as in a masked heat map."""
    numeric_df = _select_numeric_columns(read_table(spark, data_dir, PASSENGERS))
    return significant_correlations(numeric_df, alpha=alpha)


@job
def compare_classifiers(
    spark: SparkSession, data_dir: str, seed: int = 42, output_dir: str | None = None
) -> DataFrame:
    """Train several classifiers to predict survival and rank them on a holdout set."""
    passengers = read_table(spark, data_dir, PASSENGERS)
    comparison = leaderboard.compare_classifiers(
        passengers, "survived", PASSENGER_ID, seed=seed, classes=(0, 1)
    )
    deliver(output_dir, models=comparison)
    return comparison.scores


def _select_numeric_columns(passengers: DataFrame) -> DataFrame:
    return select_by_kind(remove_columns(passengers, PASSENGER_ID), "number")
