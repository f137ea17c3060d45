from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.functions.cells import round_to_leading_bits
from tests.support import numbers


def compute_cells(spark, values):
    return [
        cell
        for (cell,) in numbers(spark, x=values)
        .select(round_to_leading_bits(F.col("x")))
        .collect()
    ]


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20))
def test_rounding_preserves_sort_order(spark, values):
    cells = compute_cells(spark, sorted(values))
    assert cells == sorted(cells)


def test_rounding_leaves_small_integers_unchanged(spark):
    assert compute_cells(spark, range(-256, 257)) == list(range(-256, 257))


def test_rounded_values_have_bounded_cardinality(spark):
    df = spark.range(1_000_000).select((1 + F.col("id") / 1e6).alias("x"))
    assert df.select(round_to_leading_bits(F.col("x"))).distinct().count() == 129
