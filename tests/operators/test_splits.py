import pytest
from pyspark.sql import functions as F

from tablewright.operators.features.splits import (
    train_test_split,
    train_validate_test_split,
)
from tests import brute_force
from tests.support import assert_rows_equal, numbers, get_physical_plan


def count_rows_per_split(splits):
    counts = dict(splits.rows.groupBy("split").count().collect())
    return {name: counts.get(name, 0) for name in splits.sizes}


@pytest.mark.parametrize("n", [0, 1, 2, 11, 200, 300_001])
def test_split_sizes_are_exact(spark, n):
    splits = train_validate_test_split(spark.range(n), key="id")
    assert (
        count_rows_per_split(splits)
        == splits.sizes
        == brute_force.compute_split_sizes(n)
    )


def test_split_size_is_not_rounded_up_by_floating_point_error(spark):
    assert (
        train_test_split(spark.range(100), key="id", test_size=0.07).sizes["test"] == 7
    )


def test_splits_are_disjoint_and_cover_all_rows(spark):
    splits = train_validate_test_split(spark.range(50), key="id")
    assert_rows_equal(
        splits.train.union(splits.validate).union(splits.test), spark.range(50)
    )
    assert splits.shapes == {"train": (28, 1), "validate": (12, 1), "test": (10, 1)}


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(500)
    baseline_rows = train_test_split(df, key="id").test.collect()
    assert_rows_equal(
        train_test_split(df.orderBy(F.desc("id")).repartition(7), key="id").test,
        baseline_rows,
    )
    overlap = set(baseline_rows) & set(
        train_test_split(df, key="id", seed=43).test.collect()
    )
    assert 20 < len(overlap) < 70


def test_split_with_key_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        train_test_split(spark.range(50), key="id").rows
    )


def test_duplicate_rows_are_assigned_independently(at_any_size, spark):
    df = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("x"))
    splits = train_test_split(df)
    assert count_rows_per_split(splits) == {"train": 2100, "test": 900}
    assert_rows_equal(splits.rows.drop("split"), df)
    assert 250 < splits.test.where("x IS NULL").count() < 350


def test_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="share a key"):
        train_test_split(spark.range(10).select(F.lit(1).alias("id")), key="id")


def test_rejects_invalid_test_size_and_unknown_split_name(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        train_test_split(spark.range(10), key="id", test_size=30)
    with pytest.raises(KeyError, match="no validate set"):
        train_test_split(spark.range(10), key="id")["validate"]


def test_split_without_key_preserves_negative_zero(spark):
    split_df = train_test_split(numbers(spark, x=[0.0, -0.0, -0.0, None])).rows
    assert sorted(str(row.x) for row in split_df.collect()) == [
        "-0.0",
        "-0.0",
        "0.0",
        "None",
    ]
