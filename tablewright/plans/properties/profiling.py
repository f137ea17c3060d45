"""Data profiling jobs for the properties table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.profiling import frequencies, gaps, overview
from tablewright.operators.relational.ordering import (
    ascending,
    descending,
    add_row_number,
)
from tablewright.operators.relational.projection import as_categorical
from tablewright.operators.statistics import correlation
from tablewright.operators.statistics.quantiles import quantile_table
from tablewright.plans.properties.columns import MEASURES, PARCEL_ID, TAX_VALUE
from tablewright.registry import job
from tablewright.sources.catalog import LOOKUP_JOIN_KEYS, PROPERTIES, read_table
from tablewright.sources.outputs import deliver

# Numeric columns that are treated as categorical rather than as measures.
NUMERIC_CATEGORIES = ["fips", "yearbuilt", "regionidzip", *LOOKUP_JOIN_KEYS.values()]

COUNTED_CATEGORIES = (
    "fips",
    "regionidzip",
    "propertycountylandusecode",
    "propertyzoningdesc",
    "taxdelinquencyflag",
)


@job
def table_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the table's shape and each column's data type, kind and non-null count.

    Numeric codes are marked as categorical. The table in ``output_dir`` keeps this metadata, so
    operators that look for measures skip those columns.
    """
    properties = as_categorical(
        read_table(spark, data_dir, PROPERTIES), NUMERIC_CATEGORIES
    )
    deliver(output_dir, properties=properties)
    return overview.table_info(properties, key=PARCEL_ID)


@job
def exact_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute exact quantiles of every measure, including the tails."""
    measures = read_table(spark, data_dir, PROPERTIES, MEASURES)
    quantiles = quantile_table(
        measures, MEASURES, [percent / 100 for percent in percents]
    )
    percent = F.round(100 * F.col("probability")).cast("int")
    return quantiles.select("column_name", percent.alias("percent"), "n", "value")


@job
def approx_describe(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute summary statistics for every measure in fewer passes, using approximate quartiles."""
    measures = read_table(spark, data_dir, PROPERTIES, MEASURES)
    return overview.describe(measures, rank_error=rank_error)


@job
def value_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = COUNTED_CATEGORIES
) -> DataFrame:
    """Count the occurrences of each value in the categorical columns, most frequent first."""
    categorical_df = read_table(spark, data_dir, PROPERTIES, columns)
    return frequencies.ranked_value_counts(categorical_df, columns)


@job
def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's exact cardinality to identify key, categorical and constant columns."""
    return frequencies.distinct_counts(read_table(spark, data_dir, PROPERTIES))


@job
def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each property's missing values, highest count first."""
    return gaps.nulls_by_row(read_table(spark, data_dir, PROPERTIES), key=PARCEL_ID)


@job
def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all properties by descending tax value, nulls last."""
    tax_values = read_table(spark, data_dir, PROPERTIES, [PARCEL_ID, TAX_VALUE]).toDF(
        PARCEL_ID, "tax_value"
    )
    return add_row_number(tax_values, [descending("tax_value"), ascending(PARCEL_ID)])


@job
def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation and its p-value for every pair of measures."""
    return correlation.corr_matrix(read_table(spark, data_dir, PROPERTIES, MEASURES))
