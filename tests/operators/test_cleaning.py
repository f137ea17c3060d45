import pytest
from pyspark.sql import functions as F

from tablewright.operators.cleaning.duplicates import drop_duplicates, add_row_id
from tablewright.operators.cleaning.missing import (
    CompletenessThresholds,
    drop_incomplete,
    drop_sparse,
)
from tablewright.operators.cleaning.outliers import trim_outliers, find_upper_outliers
from tests.support import (
    NAN,
    assert_rows_equal,
    create_df,
    get_max_partition_fraction,
    numbers,
)


def test_column_threshold_rounds_half_to_even(spark):
    df = numbers(spark, two=[1, 1, None, NAN, None], one=[1, NAN, NAN, None, None])
    assert drop_sparse(
        df, CompletenessThresholds(column_share=0.5, row_share=0)
    ).columns == ["two"]


def test_row_completeness_excludes_key_and_dropped_columns(spark):
    non_null_counts = [6, 6, 6, 4, 3]
    measures = {
        f"x{i}": [1 if i < n else None for n in non_null_counts] for i in range(6)
    }
    df = numbers(spark, id=range(5), **measures, sparse=[None] * 4 + [1])
    result_df = drop_sparse(df, key="id")
    assert result_df.columns == ["id", *measures]
    assert_rows_equal(result_df.select("id"), [(0.0,), (1.0,), (2.0,), (3.0,)])


def test_rejects_completeness_threshold_above_one():
    with pytest.raises(ValueError, match="between 0 and 1"):
        CompletenessThresholds(column_share=50)


def test_empty_string_and_zero_are_not_missing(spark):
    df = create_df(spark, "text string, x double", [("", 0), (None, 1), ("a", NAN)])
    assert_rows_equal(drop_incomplete(df), [("", 0.0)])


def test_deduplication_ignores_key_and_treats_nan_as_null(spark):
    rows = [
        (5, "a", None),
        (2, "a", NAN),
        (3, "A", None),
        (9, None, 0.0),
        (8, None, -0.0),
    ]
    deduplicated_df = drop_duplicates(
        create_df(spark, "id int, text string, x double", rows), "id", "n"
    )
    assert_rows_equal(
        deduplicated_df, [(2, "a", None, 2), (3, "A", None, 1), (8, None, 0.0, 2)]
    )


def test_row_ids_are_unique_and_independent_of_partitioning(at_any_size, spark):
    rows = [(1, None)] * 7 + [(None, 1), (None, None), (2, 2), (2, 2)]
    df = create_df(spark, "a int, b int", rows)
    rows_with_ids = add_row_id(df).collect()
    assert_rows_equal([row[:2] for row in rows_with_ids], rows)
    assert len({row.row_id for row in rows_with_ids}) == len(rows)
    assert_rows_equal(add_row_id(df.repartition(5)), rows_with_ids)


def test_add_row_id_avoids_partition_skew_on_large_duplicate_group(spark):
    duplicates_df = spark.range(40_000).select(F.lit("the same").alias("text"))
    assert get_max_partition_fraction(add_row_id(duplicates_df)) < 1 / 4


@pytest.mark.parametrize(
    ("values", "kept"),
    [
        ([1, 2, 3, 10, None, NAN], [1, 2, 3]),
        ([1, 2, 3, 4, 7], [1, 2, 3, 4]),
        ([5, 5, 5, 5], []),
        ([None], []),
    ],
)
def test_trim_outliers_keeps_only_values_strictly_inside_iqr_fences(
    spark, values, kept
):
    assert_rows_equal(
        trim_outliers(numbers(spark, x=values), "x").rows, [(float(x),) for x in kept]
    )


def test_trim_outliers_computes_each_step_on_remaining_rows(spark):
    df = numbers(spark, a=[1, 2, 3, 4, 50, None], b=[1, 2, 3, 10, 11, 12], c=[7] * 6)
    assert_rows_equal(
        trim_outliers(df, ["a", "b", "c", "a"]).report(),
        [
            (1, "a", 6, 5, 2.0, 4.0, -1.0, 7.0, 1, 0, 1, 4),
            (2, "b", 4, 4, 1.75, 4.75, -2.75, 9.25, 0, 0, 1, 3),
            (3, "c", 3, 3, 7.0, 7.0, 7.0, 7.0, 0, 3, 0, 0),
            (4, "a", 0, 0, None, None, None, None, 0, 0, 0, 0),
        ],
    )


def test_reports_outlier_distances_above_upper_fence(spark):
    outliers = find_upper_outliers(
        numbers(spark, x=[1, 2, 3, 10, NAN], flat=[1] * 5, empty=[None] * 5)
    )
    distances = outliers.with_distances().select("x_outliers", "empty_outliers")
    assert_rows_equal(distances, [(0.0, None)] * 3 + [(0.75, None), (None, None)])
    assert_rows_equal(
        outliers.report().select(
            "column_name", "upper_fence", "n_outliers", "median", "std"
        ),
        [
            ("x", 9.25, 1, 0.75, None),
            ("flat", 1.0, 0, None, None),
            ("empty", None, 0, None, None),
        ],
    )
