"""Prepare the mall customer data for exploratory analysis and modelling."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.cleaning.outliers import trim_outliers
from tablewright.operators.features.encoding import IndicatorEncoder, add_indicator, cut
from tablewright.operators.features.scaling import (
    SCALED_SUFFIX,
    RangeScaler,
    RangeScalerModel,
)
from tablewright.operators.features.splits import Splits, train_validate_test_split
from tablewright.plans.customers.columns import (
    AGE_BINS,
    AGE_DECADES,
    CUSTOMER_ID,
    INCOME,
    INCOME_BINS,
    MEASURES,
)
from tablewright.registry import job
from tablewright.sources import saved_copy
from tablewright.sources.catalog import CUSTOMERS, read_table
from tablewright.sources.outputs import deliver, report_shapes
from tablewright.workspace import new_scratch_path

EXPLORATION_SEED = 1349


def with_is_male(customers: DataFrame) -> DataFrame:
    """Add ``is_male``: 1 if gender is exactly ``Male``, and 0 otherwise, including for null."""
    return add_indicator(customers, "gender", "Male", "is_male")


def with_bands(customers: DataFrame) -> DataFrame:
    """Add the bin label and index for ``age_bins``, ``age_decades`` and ``income_bins``."""
    return (
        customers.transform(cut, "age", AGE_BINS, "age_bins")
        .transform(cut, "age", AGE_DECADES, "age_decades")
        .transform(cut, INCOME, INCOME_BINS, "income_bins")
    )


class TrimmedCustomers(NamedTuple):
    """The splits with outliers removed, and the training set with gender one-hot encoded."""

    splits: Splits
    train_encoded: DataFrame


def trim_and_split(customers: DataFrame, seed: int = 123) -> TrimmedCustomers:
    """Remove age, income and spending outliers, in that order, then split the remaining rows."""
    splits = train_validate_test_split(
        trim_outliers(customers, MEASURES).rows, CUSTOMER_ID, seed=seed
    )
    encoder = IndicatorEncoder(inputCols=["gender"]).fit(splits.train)
    return TrimmedCustomers(splits, encoder.transform(splits.train))


class ScaledCustomers(NamedTuple):
    """All customers with ``is_male``, the splits with scaled columns, and the fitted scaler."""

    unsplit: DataFrame
    splits: Splits
    scaler: RangeScalerModel


def split_for_exploration(customers: DataFrame, seed: int = EXPLORATION_SEED) -> Splits:
    """Split the customers for exploration. Compare variables on the training set only."""
    return train_validate_test_split(customers, CUSTOMER_ID, seed=seed)


def encode_split_scale(
    customers: DataFrame, seed: int = EXPLORATION_SEED
) -> ScaledCustomers:
    """Encode gender, split the data, and add age and income scaled to the training set's range."""
    unsplit = with_is_male(customers)
    splits = split_for_exploration(unsplit, seed)
    scaler = RangeScaler(inputCols=["age", INCOME], suffix=SCALED_SUFFIX).fit(
        splits.train
    )
    return ScaledCustomers(unsplit, splits.transform(scaler.transform), scaler)


def load_cached_customers(
    spark: SparkSession, data_dir: str, cache_dir: str
) -> saved_copy.CachedTable:
    """Load the customers, without IDs, from the CSV cache, creating it if it does not exist."""
    read_source = partial(read_table, spark, data_dir, CUSTOMERS, ["gender", *MEASURES])
    return saved_copy.load_or_create_cache(spark, cache_dir, read_source)


@job
def mall_acquire_cached(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Ensure the customer CSV cache exists, then read from it as subsequent runs will."""
    cache_dir = cache_dir or new_scratch_path(spark, "customers")
    load_cached_customers(spark, data_dir, cache_dir)
    return load_cached_customers(spark, data_dir, cache_dir).rows


@job
def mall_trim_and_split(
    spark: SparkSession, data_dir: str, seed: int = 123, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers and split the customers into training, validation and test sets."""
    prepared = trim_and_split(read_table(spark, data_dir, CUSTOMERS), seed)
    shapes = report_shapes(spark, **prepared.splits.shapes)
    deliver(
        output_dir,
        splits=prepared.splits,
        train_encoded=prepared.train_encoded,
        shapes=shapes,
    )
    return prepared.splits.rows


@job
def mall_encode_split_scale(
    spark: SparkSession,
    data_dir: str,
    seed: int = EXPLORATION_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Prepare the customers for exploration: encode gender, split, and scale age and income."""
    unsplit, splits, scaler = encode_split_scale(
        read_table(spark, data_dir, CUSTOMERS), seed
    )
    unsplit_shape = (sum(splits.sizes.values()), len(unsplit.columns))
    shapes = report_shapes(spark, unsplit=unsplit_shape, **splits.shapes)
    deliver(output_dir, unsplit=unsplit, splits=splits, scaler=scaler, shapes=shapes)
    return splits.rows


@job
def cut_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer's age and income to labelled, ordered bins."""
    return with_bands(read_table(spark, data_dir, CUSTOMERS)).drop("gender", *MEASURES)
