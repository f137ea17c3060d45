import pytest
from pyspark.sql import functions as F

from tablewright.functions.bins import Axis, Bands
from tests.support import NAN, assert_rows_equal, numbers


def test_axis_bins_include_left_edge(spark):
    axis = Axis(0.1, 0.8, 7)
    binned_df = numbers(spark, x=[*axis.edges, None]).select(
        "x", axis.index(F.col("x"))
    )
    assert_rows_equal(
        binned_df, [*zip(axis.edges, [0, 1, 2, 3, 4, 5, 6, 6]), (None, None)]
    )


def test_axis_pads_zero_width_range():
    assert Axis.spanning(3, 3, 2).edges == [2.5, 3.0, 3.5]


def test_bands_are_left_open_and_right_closed(spark):
    bands = Bands((0, 40, 80))
    ages_df = numbers(spark, age=[0, 0.5, 40, 41, 80, 81, None, NAN])
    actual = ages_df.select(bands.label("age"), bands.place("age")).collect()
    lower_band = ("(0, 40]", 0)
    upper_band = ("(40, 80]", 1)
    no_band = (None, None)
    assert actual == [
        no_band,
        lower_band,
        lower_band,
        upper_band,
        upper_band,
        no_band,
        no_band,
        no_band,
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: Axis(0, 1, 0),
        lambda: Bands((1,)),
        lambda: Bands((0, 2, 2)),
        lambda: Bands((0, 1, 2), labels=["only one"]),
    ],
)
def test_invalid_bins_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
