import pytest
from pyspark.sql import functions as F

from tablewright import workspace
from tablewright.errors import ColumnCollisionError
from tablewright.operators.relational import joins
from tablewright.operators.relational.skew import SkewAwareTable
from tablewright.operators.relational.thinning import KeyFilter
from tests.support import (
    assert_rows_equal,
    create_df,
    get_max_partition_fraction,
    get_physical_plan,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a hot key and some null keys.

    A third of the rows have key 0 and are tied on that key's latest day.
    """
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 10 != 1, row_id % 500)
    return spark.range(0, 6000, numPartitions=24).select(
        key.alias("key"),
        F.when(row_id % 3 == 0, 9).otherwise(row_id % 7).alias("day"),
        row_id,
    )


@pytest.fixture
def lookup(spark):
    return spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("fact")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(at_any_size, skewed, lookup, how):
    assert_rows_equal(
        joins.join_lookup(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_lookup_join_supports_composite_keys(as_if_large, skewed):
    lookup_df = skewed.groupBy("key", "day").count()
    on = ["key", "day"]
    assert_rows_equal(
        joins.join_lookup(skewed, lookup_df, on, "left"),
        skewed.join(lookup_df, on, "left"),
    )


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(
    as_if_large, skewed, lookup
):
    assert get_max_partition_fraction(skewed.join(lookup, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(joins.join_lookup(skewed, lookup, "key", "left"))
        < 1 / 4
    )


def test_latest_per_key_spreads_hot_key_ties_across_partitions(as_if_large, skewed):
    latest_df = joins.latest_per_key(skewed, "key", "day")
    assert latest_df.where("key = 0").count() == 2000
    assert get_max_partition_fraction(latest_df) < 1 / 3


def test_lookup_join_rejects_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="outer"):
        joins.join_lookup(skewed, lookup, "key", "outer")


def test_latest_per_key_keeps_ties_and_duplicates_but_drops_nulls(at_any_size, spark):
    latest_rows = [(1, 5, "a"), (1, 5, "a"), (1, 5, "b"), (2, 1, "d"), (4, 9, "h")]
    dropped_rows = [
        (1, 4, "c"),
        (2, None, "e"),
        (3, None, "f"),
        (None, 7, "g"),
        *[(4, 8, "i")] * 9,
    ]
    sales_df = create_df(
        spark, "key int, day int, note string", latest_rows + dropped_rows
    )
    assert_rows_equal(joins.latest_per_key(sales_df, "key", "day"), latest_rows)


def test_latest_rows_are_joined_without_extra_shuffle(as_if_large, skewed, lookup):
    joined_df = SkewAwareTable.latest(skewed, "key", "day").join(lookup).rows
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 2


def test_small_table_prefilters_large_lookup_before_shuffle(spark):
    small_df = create_df(spark, "key bigint", [(1,), (1,), (-1,)])
    joined_df = joins.join_lookup(
        small_df, spark.range(3_000_000).toDF("key"), "key", "left_semi"
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, [(1,), (1,)])


def has_join_hint(df):
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_small_file_with_long_strings_gets_no_broadcast_hint(spark, skewed, lookup):
    notes_df = workspace.stage(
        spark.range(3000).toDF("key").withColumn("note", F.lit("x" * 9000))
    )
    assert (
        workspace.estimate_size_bytes(notes_df)
        < workspace.SMALL_BYTES
        < workspace.measure(notes_df)[1]
    )
    assert not has_join_hint(joins.join_lookup(skewed, notes_df, "key"))
    assert not has_join_hint(workspace.broadcast_if_small(notes_df))
    assert has_join_hint(workspace.broadcast_if_small(workspace.stage(lookup)))


def test_staged_tables_are_not_broadcast_when_broadcast_is_disabled(
    full_shuffles, skewed, lookup
):
    fact_df = workspace.stage(skewed)
    lookup_df = workspace.stage(lookup)
    assert "Broadcast" not in get_physical_plan(
        joins.join_lookup(fact_df, lookup_df, "key")
    )
    assert "Broadcast" not in get_physical_plan(
        SkewAwareTable.latest(fact_df, "key", "day").join(lookup_df).rows
    )
    assert not has_join_hint(workspace.broadcast_if_small(lookup_df))


def test_key_filter_keeps_all_matches_with_few_false_positives(spark):
    batch_df = spark.range(0, 100_000, 100).select(F.col("id").cast("int"))
    filtered_df = KeyFilter(batch_df, "id").thin(spark.range(-100_000, 200_000))
    assert filtered_df.where("id % 100 = 0").count() == 1000
    assert filtered_df.count() < 1010
    assert KeyFilter(batch_df.limit(0), "id").thin(batch_df).isEmpty()


def test_unknown_codes_get_null_descriptions(at_any_size, spark):
    df = create_df(spark, "id int, colour_id int", [(1, 10), (2, 99), (3, None)])
    colours_df = create_df(
        spark, "colour_id int, colour string", [(10, "red"), (11, "unused")]
    )
    enriched_df = joins.add_descriptions(df, {"colour_id": colours_df})
    assert_rows_equal(enriched_df, [(1, 10, "red"), (2, 99, None), (3, None, None)])


def test_flag_matching_keys_does_not_fan_out_on_duplicate_keys(spark):
    parcels_df = create_df(spark, "id int", [(1,), (2,)])
    sales_df = create_df(spark, "id int", [(1,), (1,), (3,)])
    assert_rows_equal(
        joins.flag_matching_keys(parcels_df, sales_df, "id", "sold"),
        [(1, True), (2, False)],
    )


@pytest.mark.parametrize(("how", "kept"), [("inner", 1), ("left", 2), ("outer", 3)])
def test_align_by_key_matches_rows_on_join_key(spark, how, kept):
    left_df = create_df(spark, "id int, a string", [(1, None), (2, "x")])
    right_df = create_df(spark, "id int, b string", [(3, "z"), (1, None)])
    rows = [
        (1, "both", None, None),
        (2, "left_only", "x", None),
        (3, "right_only", None, "z"),
    ]
    assert_rows_equal(joins.align_by_key(left_df, right_df, "id", how), rows[:kept])


def test_align_by_key_rejects_overlapping_non_key_columns(spark):
    df = create_df(spark, "id int, a string", [])
    with pytest.raises(ColumnCollisionError):
        joins.align_by_key(df, df, "id")
