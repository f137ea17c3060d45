import math

import pytest
from pyspark.sql import functions as F

from tablewright.functions.significance import correlation_p_value, t_tails
from tests import brute_force
from tests.support import create_df


def compute_p_values(spark, cases, p_value_fn=t_tails):
    df = create_df(spark, "a double, b double", cases)
    return [p for (p,) in df.select(p_value_fn(F.col("a"), F.col("b"))).collect()]


def test_t_p_values_match_numerical_integration(spark):
    cases = [(t, dof) for t in (0, -0.3, 1, 2.5, 6) for dof in (1, 2, 5.5, 400, 90_000)]
    expected = [brute_force.two_sided_t_p_value(*case) for case in cases]
    assert compute_p_values(spark, cases) == pytest.approx(expected, rel=1e-6)


def test_t_p_values_match_normal_distribution_for_large_dof(spark):
    t_statistics = [1e-4, 0.5, 1.96, 5]
    expected = [math.erfc(t / math.sqrt(2)) for t in t_statistics]
    assert compute_p_values(spark, [(t, 1e12) for t in t_statistics]) == pytest.approx(
        expected, rel=1e-5
    )


def test_p_value_is_zero_when_tiny_and_null_when_undefined(spark):
    assert compute_p_values(spark, [(40, 100), (None, 5), (1, None), (0, 0)]) == [
        0.0,
        None,
        None,
        None,
    ]


def test_correlation_p_values(spark):
    cases = [(0.8, 5), (1, 3), (-1, 9), (1, 2), (None, 9)]
    expected = [pytest.approx(0.104088, abs=1e-6), 0.0, 0.0, None, None]
    assert compute_p_values(spark, cases, correlation_p_value) == expected
