"""Error analysis of the external price estimates by region and property attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.significance import ALPHA
from tablewright.operators.charts.boxes import grouped_box_stats
from tablewright.operators.models.evaluation import compare_with_baseline
from tablewright.operators.statistics.correlation import target_correlations
from tablewright.operators.statistics.hypothesis import mean_test
from tablewright.operators.statistics.samples import pairwise_group_stats
from tablewright.plans.properties.columns import (
    LOG_ERROR,
    ESTIMATE,
    MEASURES,
    PRICE,
    SALE_DATE,
)
from tablewright.plans.properties.extract import read_complete_sales, read_latest_sales
from tablewright.registry import job
from tablewright.workspace import stage

COUNTY = "fips"
ZIP_CODE = "regionidzip"


@job
def target_corr_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the property measures by how strongly they correlate with the latest sale's logerror."""
    return target_correlations(
        read_latest_sales(spark, data_dir, MEASURES), LOG_ERROR, MEASURES
    )


@job
def county_error_tests(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Compare mean logerror for each pair of counties, using Levene's test to choose the t-test.

    Counties with a single sale are excluded. The p-values are not corrected for multiple comparisons.
    """
    pair_stats = pairwise_group_stats(
        _read_errors_with_region(spark, data_dir, COUNTY), LOG_ERROR, COUNTY
    )
    return (
        mean_test(pair_stats.where(F.least("n_a", "n_b") >= 2), alpha)
        .withColumnsRenamed({"group_a": "fips_a", "group_b": "fips_b"})
        .select(
            *(
                f"{prefix}_{suffix}"
                for prefix in (COUNTY, "n", "mean")
                for suffix in "ab"
            ),
            *("levene_w", "levene_p", "method", "t_stat", "df", "p_value"),
        )
    )


@job
def error_box_stats_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of logerror per ZIP code to show the estimates' bias and spread."""
    errors = _read_errors_with_region(spark, data_dir, ZIP_CODE)
    return grouped_box_stats(errors, LOG_ERROR, by=ZIP_CODE).drop(
        "min_value", "max_value"
    )


@job
def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the estimates against a mean-price baseline per ZIP code and quarter."""
    sales = read_complete_sales(
        spark, data_dir, [SALE_DATE, PRICE, ESTIMATE], [ZIP_CODE]
    )
    sales_with_quarter = sales.withColumn(
        "quarter_start", F.trunc(SALE_DATE, "quarter")
    )
    group_cols = [ZIP_CODE, "quarter_start"]
    metrics = compare_with_baseline(sales_with_quarter, PRICE, ESTIMATE, by=group_cols)
    return metrics.select(
        *group_cols, "n", "mean_residual", "rmse_model", "rmse_baseline", "better"
    )


def _read_errors_with_region(
    spark: SparkSession, data_dir: str, region_col: str
) -> DataFrame:
    """Join each non-null logerror to its parcel's ``region_col`` and stage the result for reuse."""
    return stage(read_complete_sales(spark, data_dir, [LOG_ERROR], [region_col]))
