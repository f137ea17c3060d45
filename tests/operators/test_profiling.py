import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.operators.cleaning.missing import (
    CompletenessStats,
    CompletenessThresholds,
    drop_sparse,
)
from tablewright.operators.profiling import frequencies, gaps
from tablewright.operators.profiling.overview import describe, table_info
from tablewright.operators.profiling.summary import TableProfile
from tablewright.operators.relational.projection import as_categorical
from tests.support import NAN, assert_rows_equal, create_df

DAY = datetime.date(2017, 5, 1)


@pytest.fixture
def table(spark):
    rows = [
        (2**53, 0.0, "a", 10, DAY, None),
        (2**53 + 1, -0.0, "", 9, DAY, None),
        (3, NAN, "A", 10, None, None),
        (4, 3.0, "a", None, None, None),
    ]
    schema = "id bigint, `x.y` double, text string, code int, day date, empty double"
    return as_categorical(create_df(spark, schema, rows), "code")


def test_table_info_classifies_key_numeric_and_categorical_columns(table):
    assert_rows_equal(
        table_info(table, key="id"),
        [
            ("id", 0, "bigint", "key", 4, 4, 6),
            ("x.y", 1, "double", "number", 3, 4, 6),
            ("text", 2, "string", "category", 4, 4, 6),
            ("code", 3, "int", "category", 3, 4, 6),
            ("day", 4, "date", "category", 2, 4, 6),
            ("empty", 5, "double", "number", 0, 4, 6),
        ],
    )


def test_describe_summarises_numeric_columns(table):
    expected = [
        ("x.y", 3, 1.0, 3**0.5, 0.0, 0.0, 0.0, 1.5, 3.0),
        ("empty", 0, *[None] * 7),
    ]
    assert_rows_equal(describe(table.drop("id")), expected)
    assert describe(table.limit(1), "id").first().std is None
    assert describe(table.select("text")).isEmpty()


def test_values_are_ranked_by_count_then_lexicographically(at_any_size, table):
    assert_rows_equal(
        frequencies.ranked_value_counts(table),
        [
            ("text", "a", 2, 1),
            ("text", "", 1, 2),
            ("text", "A", 1, 3),
            ("code", "10", 2, 1),
            ("code", "9", 1, 2),
            ("day", "2017-05-01", 2, 1),
        ],
    )


def test_grouped_value_counts_include_within_group_proportions(at_any_size, table):
    counts_df = frequencies.grouped_value_counts(table, "text", by="code")
    assert_rows_equal(
        counts_df, [(10, "a", 1, 0.5), (10, "A", 1, 0.5), (9, "", 1, 1.0)]
    )


def test_distinct_counts_preserve_bigint_precision_and_ignore_sign_of_zero(table):
    expected = list(zip(table.columns, [4, 2, 3, 2, 1, 0]))
    assert_rows_equal(frequencies.distinct_counts(table), expected)
    assert_rows_equal(
        frequencies.approx_distinct_counts(table).drop("non_null"), expected
    )
    assert_rows_equal(
        frequencies.distinct_values(table, "x.y"), [(0.0,), (3.0,), (None,)]
    )


def test_approx_distinct_counts_are_within_tolerance(spark):
    df = spark.range(300_000).select(
        "id", (F.col("id") % 20_000).cast("string").alias("text")
    )
    counts = {
        row.column_name: row for row in frequencies.approx_distinct_counts(df).collect()
    }
    assert counts["id"].approx_distinct == pytest.approx(300_000, rel=0.03)
    assert counts["text"].approx_distinct == pytest.approx(20_000, rel=0.03)
    assert counts["text"].non_null == 300_000


def test_null_counts_by_column_and_row_are_sorted_descending(table):
    assert gaps.nulls_by_col(table, key="id").collect() == [
        ("empty", 4, 100.0, 1),
        ("day", 2, 50.0, 2),
        ("code", 1, 25.0, 3),
        ("x.y", 1, 25.0, 4),
        ("text", 0, 0.0, 5),
    ]
    expected_by_row = [
        (3, 3, 60.0),
        (4, 3, 60.0),
        (2**53, 1, 20.0),
        (2**53 + 1, 1, 20.0),
    ]
    assert gaps.nulls_by_row(table, key="id").collect() == expected_by_row
    assert [row.num_cols_missing for row in gaps.nulls_by_row(table).collect()] == [
        3,
        3,
        1,
        1,
    ]


@pytest.mark.parametrize(
    "thresholds",
    [
        CompletenessThresholds(),
        CompletenessThresholds(1, 1),
        CompletenessThresholds(0, 1),
    ],
)
def test_missing_patterns_predict_completeness_after_drop_sparse(
    at_any_size, table, thresholds
):
    patterns = gaps.MissingPatterns(table)
    assert patterns.fill == CompletenessStats.of(table)
    assert patterns.fill_after(thresholds) == CompletenessStats.of(
        drop_sparse(table, thresholds)
    )


def test_profile_writes_all_output_tables(spark, table, tmp_path):
    TableProfile(table, key="id").save(str(tmp_path))
    row_counts = {
        path.name: spark.read.parquet(str(path)).count() for path in tmp_path.iterdir()
    }
    expected_section_counts = {
        "info": 15,
        "describe": 14,
        "bins": 10,
        "values": 6,
        "row_nulls": 2,
    }
    assert row_counts == {
        "report": 47,
        "preview": 3,
        "columns": 6,
        "nulls_by_col": 5,
        "nulls_by_row": 4,
    }
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert (
        dict(report_df.groupBy("section").count().collect()) == expected_section_counts
    )


@pytest.mark.parametrize("columns", [["text"], ["id"]])
def test_profile_handles_empty_table_without_numeric_or_categorical_columns(
    table, columns
):
    report_df = TableProfile(table.select(columns).limit(0)).report
    assert [dtype for _, dtype in report_df.dtypes] == [
        "string",
        "string",
        "string",
        "double",
    ]
    assert_rows_equal(
        report_df.where("section = 'info'").select("value"), [(0.0,), (0.0,), (None,)]
    )


@pytest.mark.parametrize("constant", [0.0, 0.3, 1.0, 2016.0])
def test_profile_assigns_constant_column_to_lower_middle_bin(spark, constant):
    report_df = TableProfile(create_df(spark, "x double", [(constant,)] * 3)).report
    assert_rows_equal(
        report_df.where("section = 'bins' AND value > 0"), [("bins", "x", "4", 3.0)]
    )
