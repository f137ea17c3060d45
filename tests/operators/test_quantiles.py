import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators.statistics.group_quantiles import group_quantiles
from tablewright.operators.statistics.quantiles import Distributions, quantile_table
from tests import brute_force
from tests.support import NAN, assert_rows_equal, create_df, numbers, to_pandas

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.75, 0.99, 1]


def generate_edge_case_columns(n=600):
    rng = np.random.default_rng(1)
    return {
        "long_tail": rng.lognormal(10, 2, n),
        "tiny_spread": 4e7 + rng.normal(0, 0.01, n),
        "around_zero": rng.standard_cauchy(n) * 1e-3,
        "a_third_equal": np.where(np.arange(n) % 3, rng.normal(250, 0.1, n), 250),
        "few_values": rng.integers(0, 4, n).astype(float),
        "constant": np.full(n, 0.1),
    }


def test_quartiles_interpolate_and_ignore_missing_values(spark):
    df = numbers(spark, x=[10, None, 2, NAN, 3, 1], empty=[None] * 6)
    expected = [("x", 0.25, 4, 1.75), ("x", 0.75, 4, 4.75)]
    expected += [("empty", 0.25, 0, None), ("empty", 0.75, 0, None)]
    assert_rows_equal(quantile_table(df, ["x", "empty"], [0.25, 0.75]), expected)


def test_quantiles_and_moments_are_exact_on_edge_case_columns(at_any_size, spark):
    columns = generate_edge_case_columns()
    distributions = Distributions(numbers(spark, **columns))
    for name, actual in distributions.quantiles(PROBABILITIES).items():
        values = pd.Series(columns[name])
        assert actual == pytest.approx(
            values.quantile(PROBABILITIES).tolist(), rel=1e-15, abs=0
        )
        assert distributions.extremes[name] == (values.min(), values.max())
        assert distributions.moments(name) == pytest.approx(
            (600, values.mean(), values.std())
        )
    assert distributions.moments("constant") == (600, 0.1, 0.0)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False) | st.floats(1, 1.001),
        min_size=1,
    )
)
def test_values_at_matches_sorted_order(spark, values):
    keys = [("x", position) for position in range(len(values))]
    actual = Distributions(numbers(spark, x=values)).values_at(keys)
    assert [actual[key] for key in keys] == sorted(values)


def test_quantiles_are_exact_for_a_million_distinct_values(spark):
    df = spark.range(1_000_001).select(
        (F.col("id") * 7919 % 1_000_001 + 10**9).alias("x")
    )
    assert Distributions(df).quantiles([0.25, 0.5])["x"] == [
        1_000_250_000,
        1_000_500_000,
    ]


@pytest.mark.parametrize("rank_error", [0.001, 0.05])
def test_approximate_quantiles_are_within_rank_error(spark, rank_error):
    columns = generate_edge_case_columns(20_000)
    compute_quantiles = Distributions(
        numbers(spark, **columns), rank_error=rank_error
    ).quantiles
    for name, actual in compute_quantiles(PROBABILITIES).items():
        assert actual == sorted(actual)
        for p, value in zip(PROBABILITIES, actual):
            assert brute_force.is_approx_quantile(columns[name], value, p, rank_error)


@pytest.mark.parametrize("probabilities", [[], [-0.1], [50]])
def test_rejects_invalid_probabilities(spark, probabilities):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantile_table(numbers(spark, x=[1]), "x", probabilities)


def test_group_quantiles_are_exact_for_groups_of_any_size(at_any_size, spark):
    groups = {
        **generate_edge_case_columns(),
        "one": [5.0],
        "two": [1.0, 1.001],
        "gaps": [None, NAN, 3.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_df(
        spark, "`the.group` string, x double", [*rows, (None, 1.0), ("empty", None)]
    )
    named_probabilities = {f"p{p}": p for p in PROBABILITIES}
    actual = to_pandas(
        group_quantiles(df, "x", "the.group", named_probabilities)
    ).set_index("the.group")
    assert set(actual.index) == set(groups)
    for name, values in groups.items():
        expected = pd.Series(values, dtype=float).quantile(PROBABILITIES).tolist()
        assert actual.loc[name].tolist() == pytest.approx(expected, rel=1e-15, abs=0)
