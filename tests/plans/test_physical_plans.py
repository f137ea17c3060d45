"""Check the scans and shuffles in the jobs' physical plans."""

import re

import pytest

from tablewright.operators.cleaning import duplicates
from tablewright.plans.customers.preparation import cut_bins, mall_trim_and_split
from tablewright.plans.flowers.jobs import flower_clustering
from tablewright.plans.passengers.jobs import one_hot, passenger_data_prep
from tablewright.plans.properties.cleaning import (
    add_outlier_columns,
    property_wrangle_clean,
)
from tablewright.plans.properties.extract import property_acquire
from tablewright.plans.properties.preparation import property_prepare_splits
from tablewright.plans.transactions.jobs import head_largest_errors, regression_errors
from tablewright.workspace import stage
from tests.support import get_physical_plan


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        add_outlier_columns,
        cut_bins,
        flower_clustering,
        head_largest_errors,
        mall_trim_and_split,
        one_hot,
        passenger_data_prep,
    ],
)
def test_plan_has_no_shuffle_or_python_udf(spark, odd_dir, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(job(spark, odd_dir))
    )


def test_regression_errors_scans_two_columns_once(spark, odd_dir):
    plan = get_physical_plan(regression_errors(spark, odd_dir))
    assert get_scanned_columns(plan) == [["saleprice", "estimate"]]


def test_extract_scans_and_shuffles_sales_once_with_column_pruning(spark, odd_dir):
    plan = get_physical_plan(property_acquire(spark, odd_dir))
    scans = [
        columns for columns in get_scanned_columns(plan) if "transactiondate" in columns
    ]
    assert scans == [["parcelid", "logerror", "transactiondate"]]
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("CartesianProduct|NestedLoop", plan)


def test_not_null_filters_are_pushed_down(spark, odd_dir):
    plan = get_physical_plan(property_acquire(spark, odd_dir))
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*?)ReadSchema", plan))
    assert "IsNotNull(latitude)" in pushed_filters
    assert "IsNotNull(transactiondate)" in pushed_filters


def test_large_extract_uses_salting_and_prunes_sales_columns(
    as_if_large, spark, odd_dir
):
    plan = get_physical_plan(property_acquire(spark, odd_dir))
    scans = [
        columns for columns in get_scanned_columns(plan) if "transactiondate" in columns
    ]
    assert scans == [["parcelid", "logerror", "transactiondate"]]
    assert "_salt" in plan and not re.search("CartesianProduct|NestedLoop", plan)


def test_fitting_splits_does_not_shuffle_string_columns(
    at_any_size, spark, odd_dir, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        duplicates, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    result = property_prepare_splits(spark, odd_dir)
    (counts_df,) = staged_dfs
    assert "string" not in dict(counts_df.dtypes).values()
    assert "desc" not in get_physical_plan(counts_df)
    assert not any("predictions_2017" in path for path in result.inputFiles())


def test_cleaning_prunes_dropped_columns_from_scan(at_any_size, spark, odd_dir):
    (columns,) = get_scanned_columns(
        get_physical_plan(property_wrangle_clean(spark, odd_dir))
    )
    assert "parcelid" in columns and "storytypeid" not in columns
