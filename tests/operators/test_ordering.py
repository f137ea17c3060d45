import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators.relational import ordering
from tablewright.operators.relational.ordering import ascending, descending
from tablewright.operators.relational.subsets import Subsets, read_subset
from tests.support import (
    assert_rows_equal,
    create_df,
    get_max_partition_fraction,
    get_physical_plan,
)


@pytest.fixture
def table(spark):
    """Return a skewed DataFrame: half the rows share one value, and some values and groups are null."""
    row_id = F.col("id")
    value = F.when(row_id % 2 == 0, 7).when(row_id % 11 != 0, row_id * 37 % 101)
    return spark.range(600).withColumns(
        {"value": value, "g": F.nullif(row_id % 3, F.lit(0))}
    )


@pytest.mark.parametrize("within", [[], ["g"]])
def test_add_row_number_matches_window_function(at_any_size, table, within):
    order = [descending("value"), ascending("id")]
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    assert_rows_equal(
        ordering.add_row_number(table, order, within),
        table.withColumn("position", row_number),
    )


def test_add_row_number_spreads_skewed_value_across_partitions(full_shuffles, table):
    numbered_df = ordering.add_row_number(table, [descending("value"), ascending("id")])
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert get_max_partition_fraction(numbered_df) < 1 / 4


@pytest.mark.parametrize("top_rows", [0, 1000])
def test_head_and_get_row_at_follow_sort_order(spark, monkeypatch, top_rows):
    monkeypatch.setattr(ordering, "TOP_ROWS", top_rows)
    df = create_df(spark, "id int, value int", [(30, None), (10, 1), (70, 5), (20, 5)])
    head_df = ordering.head(df, [descending("value"), ascending("id")], 3)
    assert_rows_equal(head_df, [(20, 5, 1), (70, 5, 2), (10, 1, 3)])
    assert_rows_equal(ordering.get_row_at(df, 2, "id"), [(30, None)])
    assert ordering.get_row_at(df, 4, "id").isEmpty()


def test_each_subset_can_be_read_independently(spark, tmp_path):
    labels = ["a", "A", "a ", "", "x/y?", "long" * 200]
    rows = [(label, i) for i, label in enumerate([*labels, "a", None])]
    subsets = Subsets(create_df(spark, "label string, n int", rows), "label")
    subsets.save(str(tmp_path / "subsets"))
    for label in labels:
        expected = [row for row in rows if row[0] == label]
        assert_rows_equal(subsets[label], expected)
        assert_rows_equal(
            read_subset(spark, str(tmp_path / "subsets"), label), expected
        )
    assert_rows_equal(
        subsets.summarise(), [(label, 1 + (label == "a")) for label in labels]
    )
