from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators.statistics.hypothesis import (
    levene,
    mean_test,
    student,
    welch,
)
from tablewright.operators.statistics.samples import pairwise_group_stats, two_samples
from tests import brute_force
from tests.support import NAN, assert_rows_equal, create_df


def run_two_sample_comparison(spark, a, b):
    rows = [("a", x) for x in a] + [("b", x) for x in b] + [("neither", 99), (None, 99)]
    comparisons = {"a against b": (F.col("side") == "a", F.col("side") == "b")}
    return two_samples(
        create_df(spark, "side string, x double", rows),
        "x",
        comparisons,
        with_medians=True,
    )


def test_statistics_match_hand_computed_values(spark):
    samples = run_two_sample_comparison(
        spark, [1, 2, 3, 4, 5, None], [2, 4, 6, 8, 10, NAN]
    )
    columns = ["t_stat", "df", "p_value", "reject"]
    assert_rows_equal(
        student(samples).select(columns), [(-1.897367, 8, 0.094350, False)], 1e-5
    )
    assert_rows_equal(
        welch(samples).select(columns), [(-1.897367, 5.882353, 0.107531, False)], 1e-5
    )
    levene_df = levene(samples, alpha=0.2).select(
        "median_b", "w_stat", "p_value", "reject"
    )
    assert_rows_equal(levene_df, [(6.0, 2.057143, 0.189404, True)], 1e-5)


@pytest.mark.parametrize(
    ("a", "b"), [([], [1, 2, 4]), ([1], [2]), ([0.1] * 7, [0.3] * 9)]
)
def test_results_are_null_on_division_by_zero(spark, a, b):
    samples = run_two_sample_comparison(spark, a, b)
    for test_fn, statistic in [(student, "t_stat"), (welch, "df"), (levene, "w_stat")]:
        assert test_fn(samples).select(statistic, "p_value", "reject").first() == (
            None,
            None,
            None,
        )
    assert mean_test(samples).first().method == "student"


@pytest.mark.parametrize(
    ("a", "b"), [([0.1, 0.7], [0.2, 0.35]), ([1e9 + 0.1, 1e9 + 0.7] * 4, [3])]
)
def test_levene_is_null_when_deviations_differ_only_by_rounding_error(spark, a, b):
    df = create_df(spark, "g int, x double", [(1, x) for x in a] + [(2, x) for x in b])
    for samples in (
        run_two_sample_comparison(spark, a, b),
        pairwise_group_stats(df, "x", "g"),
    ):
        result_df = mean_test(samples).select("levene_w", "levene_p", "method")
        assert result_df.first() == (None, None, "student")


def test_selects_student_or_welch_per_group_pair_by_variance_equality(
    at_any_size, spark
):
    rng = np.random.default_rng(3)
    low_variance = pd.Series(rng.normal(0, 1, 80))
    groups = {
        1: low_variance,
        2: low_variance[:50] + 1,
        10: pd.Series(rng.normal(0, 6, 30)),
    }
    rows = [(name, x) for name, values in groups.items() for x in values]
    result_df = mean_test(
        pairwise_group_stats(
            create_df(spark, "g int, x double", [*rows, (None, 5)]), "x", "g"
        )
    )

    expected = []
    for a, b in combinations(groups, 2):
        method = "welch" if b == 10 else "student"
        t, dof = getattr(brute_force, method)(groups[a], groups[b])
        w = brute_force.levene(groups[a], groups[b])
        expected.append(
            (a, b, w, method, t, float(dof), brute_force.two_sided_t_p_value(t, dof))
        )
    columns = ["group_a", "group_b", "levene_w", "method", "t_stat", "df", "p_value"]
    assert_rows_equal(result_df.select(columns), expected, 1e-7)
