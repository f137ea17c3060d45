"""Jobs that compute the data for individual customer charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.charts import boxes, density, grids, histograms
from tablewright.operators.profiling import frequencies
from tablewright.plans.customers.columns import (
    AGE_BINS,
    AGE_DECADES,
    INCOME,
    MEASURES,
    SPENDING,
    VARIABLES,
)
from tablewright.plans.customers.preparation import with_is_male
from tablewright.registry import job
from tablewright.sources.catalog import CUSTOMERS, read_table


@job
def binned_counts(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Count age, income and spending values in equal-width, right-closed bins."""
    return histograms.binned_counts(
        read_table(spark, data_dir, CUSTOMERS), MEASURES, bins
    )


@job
def grouped_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for spending by gender and by age band."""
    customers_df = read_table(spark, data_dir, CUSTOMERS).withColumn(
        "age_bins", AGE_BINS.label("age")
    )
    unpivoted_df = customers_df.unpivot(
        SPENDING, ["gender", "age_bins"], "grouped_by", "group_name"
    )
    box_stats_df = boxes.grouped_box_stats(
        unpivoted_df, SPENDING, by=["grouped_by", "group_name"]
    )
    return box_stats_df.drop("min_value", "max_value")


@job
def grouped_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of spending by gender, for a violin plot."""
    return density.grouped_density(
        read_table(spark, data_dir, CUSTOMERS), SPENDING, by="gender"
    )


@job
def grouped_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by gender and spending score, for a swarm plot."""
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    return frequencies.grouped_value_counts(customers_df, SPENDING, by="gender")


@job
def scatter_grid(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Bin income against spending into a 2D grid, with the mean age per cell for colouring."""
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    return grids.scatter_grid(
        customers_df, INCOME, SPENDING, bins=bins, mean_age=F.avg("age")
    )


@job
def faceted_grid(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Bin income against spending, faceted by age band and gender on shared axes."""
    banded_df = read_table(spark, data_dir, CUSTOMERS).withColumn(
        "age_band", AGE_DECADES.label("age")
    )
    return grids.scatter_grid(
        banded_df, INCOME, SPENDING, by=["age_band", "gender"], bins=bins
    )


@job
def pair_grid(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute joint counts for each pair of customer variables and a histogram per variable."""
    return grids.pair_grid(
        with_is_male(read_table(spark, data_dir, CUSTOMERS)), VARIABLES, bins
    )
