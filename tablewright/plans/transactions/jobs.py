"""Jobs that profile sales, remove outliers, create train/test splits and evaluate estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.charts.histograms import histograms
from tablewright.operators.cleaning.outliers import trim_outliers
from tablewright.operators.features import splits
from tablewright.operators.models import evaluation
from tablewright.operators.profiling import frequencies
from tablewright.operators.profiling.overview import describe
from tablewright.operators.relational import joins
from tablewright.operators.relational.ordering import ascending, descending, head
from tablewright.operators.statistics import correlation
from tablewright.plans.properties.columns import (
    LOG_ERROR,
    ESTIMATE,
    PARCEL_ID,
    PRICE,
    SALE_DATE,
)
from tablewright.registry import job
from tablewright.sources.catalog import TRANSACTIONS, read_table
from tablewright.sources.outputs import deliver


@job
def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of log error, price and estimate."""
    return describe(
        read_table(spark, data_dir, TRANSACTIONS), [LOG_ERROR, PRICE, ESTIMATE]
    )


@job
def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's number of distinct values in one pass, without shuffling rows."""
    return frequencies.approx_distinct_counts(read_table(spark, data_dir, TRANSACTIONS))


@job
def histogram(
    spark: SparkSession, data_dir: str, column: str = LOG_ERROR, bins: int = 10
) -> DataFrame:
    """Compute the histogram of a column (log error by default) over all sales."""
    return histograms(read_table(spark, data_dir, TRANSACTIONS), column, bins).drop(
        "column_name"
    )


@job
def head_largest_errors(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` sales by absolute log error."""
    sales_df = read_table(
        spark, data_dir, TRANSACTIONS, [PARCEL_ID, SALE_DATE, LOG_ERROR]
    )
    sales_df = sales_df.withColumn("abs_logerror", F.abs(LOG_ERROR))
    sort_keys = [
        descending("abs_logerror"),
        *map(ascending, [PARCEL_ID, SALE_DATE, LOG_ERROR]),
    ]
    return head(sales_df, sort_keys, n).select("position", *sales_df.columns)


@job
def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales on each parcel's latest sale date, including ties and duplicates."""
    return joins.latest_per_key(
        read_table(spark, data_dir, TRANSACTIONS), PARCEL_ID, SALE_DATE
    )


@job
def approx_outlier_trim(
    spark: SparkSession,
    data_dir: str,
    rank_error: float = 0.001,
    output_dir: str | None = None,
) -> DataFrame:
    """Remove outlier sales using approximate quartiles and report the IQR fences applied."""
    sales_df = read_table(spark, data_dir, TRANSACTIONS)
    trim_result = trim_outliers(
        sales_df, [PRICE, ESTIMATE, LOG_ERROR], rank_error=rank_error
    )
    deliver(output_dir, trimmed=trim_result.rows)
    return trim_result.report().drop("n_missing", "n_low", "n_high")


@job
def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_size: float = 0.3,
    seed: int = 42,
    output_dir: str | None = None,
) -> DataFrame:
    """Split sales, which have duplicates and no primary key, into exact-size train and test sets."""
    sales_df = read_table(spark, data_dir, TRANSACTIONS)
    split_result = splits.train_test_split(sales_df, test_size=test_size, seed=seed)
    deliver(output_dir, splits=split_result)
    return split_result.rows


@job
def spearman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Spearman rank correlation test between sale price and log error."""
    return correlation.spearman_test(
        read_table(spark, data_dir, TRANSACTIONS), PRICE, LOG_ERROR
    )


@job
def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SSE, ESS, TSS, MSE and RMSE of the estimates against the sale prices."""
    return evaluation.regression_errors(
        read_table(spark, data_dir, TRANSACTIONS), PRICE, ESTIMATE
    )


@job
def better_than_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the estimates outperform a baseline that always predicts the mean price."""
    sales_df = read_table(spark, data_dir, TRANSACTIONS)
    return evaluation.compare_with_baseline(sales_df, PRICE, ESTIMATE).drop(
        "mean_residual"
    )


@job
def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's price ``y``, estimate ``yhat`` and residual."""
    sales_df = read_table(
        spark, data_dir, TRANSACTIONS, [PARCEL_ID, SALE_DATE, PRICE, ESTIMATE]
    )
    predictions_df = sales_df.withColumnsRenamed({PRICE: "y", ESTIMATE: "yhat"})
    return evaluation.with_residuals(predictions_df, "y", "yhat")


@job
def residual_grid(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Bin the residual plot of all sales into a 2D grid that shows bias and heteroscedasticity."""
    sales_df = read_table(spark, data_dir, TRANSACTIONS)
    return evaluation.residual_grid(sales_df, PRICE, ESTIMATE, bins)
