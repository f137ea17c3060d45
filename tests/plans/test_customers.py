import math

import pandas as pd
import pytest

from tablewright.plans.customers import preparation, segments
from tablewright.plans.customers.columns import MEASURES
from tablewright.plans.customers.questions import mall_explore_tests
from tablewright.plans.customers.report import mall_explore_report
from tablewright.sources.catalog import CUSTOMERS
from tests import brute_force
from tests.support import assert_rows_equal, read_pandas, to_pandas


@pytest.fixture(scope="module")
def customers(odd_dir):
    return read_pandas(odd_dir, CUSTOMERS)


@pytest.fixture(scope="module")
def train(spark, odd_dir):
    return to_pandas(preparation.mall_encode_split_scale(spark, odd_dir)).query(
        "split == 'train'"
    )


def test_trims_outliers_splits_and_encodes_train(spark, odd_dir, customers, outputs):
    rows = to_pandas(
        preparation.mall_trim_and_split(spark, odd_dir, output_dir=outputs.folder)
    )
    inliers = brute_force.trimmed(customers, MEASURES).astype(
        dict.fromkeys(MEASURES, int)
    )
    sizes = brute_force.compute_split_sizes(len(inliers))
    assert_rows_equal(rows.drop(columns="split"), inliers)
    assert rows.split.value_counts().to_dict() == sizes
    assert_rows_equal(outputs.splits(), rows)
    assert_rows_equal(
        outputs.table("shapes"), [(name, size, 5) for name, size in sizes.items()]
    )

    encoded = outputs.table("train_encoded")
    expected = outputs.table("splits/train")
    levels = ["", " Male", "Female", "Male", "male__2"]
    assert list(encoded) == [
        "customer_id",
        *MEASURES,
        *(f"gender_{level}" for level in levels),
    ]
    assert_rows_equal(encoded, pd.get_dummies(expected, dtype=int))


def test_encodes_splits_and_fits_scaler_on_train(spark, odd_dir, customers, outputs):
    rows = to_pandas(
        preparation.mall_encode_split_scale(spark, odd_dir, output_dir=outputs.folder)
    )
    encoded = customers.assign(is_male=(customers.gender == "Male").astype(int))
    scaled = brute_force.min_max(
        rows[["age", "annual_income"]], rows[rows.split == "train"]
    )
    assert_rows_equal(rows[encoded.columns], encoded)
    assert_rows_equal(outputs.table("unsplit"), encoded)
    assert rows.split.value_counts().to_dict() == brute_force.compute_split_sizes(
        len(customers)
    )
    assert rows.filter(like="_scaled").to_numpy() == pytest.approx(
        scaled.to_numpy(), nan_ok=True
    )
    assert set(outputs.table("shapes").name) == {"unsplit", "train", "validate", "test"}


def test_hypothesis_tests_match_reference_on_train(spark, odd_dir, train):
    scored = train.dropna(subset="spending_score")
    group_masks = {
        "gender": (scored.gender == "Male", scored.gender == "Female"),
        "age": (scored.age <= 40, scored.age > 40),
    }
    expected = []
    for name, masks in group_masks.items():
        a, b = (scored.spending_score[mask] for mask in masks)
        n, w = len(a) + len(b), brute_force.levene(a, b)
        variance_p = brute_force.two_sided_t_p_value(math.sqrt(w), n - 2)
        method = "welch" if variance_p < 0.05 else "student"
        t, dof = getattr(brute_force, method)(a, b)
        expected.append((f"{name}_variance", "levene", n, w, variance_p))
        expected.append(
            (f"{name}_mean", method, n, t, brute_force.two_sided_t_p_value(t, dof))
        )
    pairs = scored[["annual_income", "spending_score"]].dropna()
    n = len(pairs)
    rho = pairs.rank().corr().iloc[0, 1]
    rank_p = brute_force.two_sided_t_p_value(
        rho * math.sqrt((n - 2) / (1 - rho**2)), n - 2
    )
    expected.append(("income_rank", "spearman", n, rho, rank_p))
    assert_rows_equal(
        mall_explore_tests(spark, odd_dir), [(*a, a[-1] < 0.05) for a in expected], 1e-7
    )


def test_report_contains_data_for_every_chart(
    spark, odd_dir, customers, train, outputs
):
    report = to_pandas(mall_explore_report(spark, odd_dir, outputs.folder))

    def sum_measure(chart, measure, by="series"):
        rows = report[(report.chart == chart) & (report.measure == measure)]
        return rows.groupby(by).value.sum().to_dict()

    kinds = set(
        "bars histogram statistics box violin swarm scatter facets pairs".split()
    )
    by_gender = train.groupby("gender").spending_score
    plotted = train.dropna(subset=["age", "spending_score"])
    assert set(report.kind) == kinds
    assert sum_measure("all_genders", "n") == customers.gender.value_counts().to_dict()
    assert (
        sum_measure("all_distributions", "n", by="panel")
        == customers[MEASURES].count().to_dict()
    )
    assert (
        sum_measure("spending_by_gender_box", "median") == by_gender.median().to_dict()
    )
    assert sum_measure("spending_by_gender_swarm", "n") == by_gender.count().to_dict()
    assert sum_measure("age_vs_spending", "n", by="kind") == {"scatter": len(plotted)}
    bin_counts = (
        pd.cut(plotted.annual_income, [0, 50, 60, 90, 150])
        .dropna()
        .astype(str)
        .value_counts()
    )
    assert (
        sum_measure("age_vs_spending_by_income_bins", "n", by="panel")
        == bin_counts.to_dict()
    )
    assert all(len(outputs.table(f"charts/{chart}")) for chart in set(report.chart))


def test_marketing_segments_are_five_near_optimal_clusters(
    spark, odd_dir, customers, outputs
):
    result = to_pandas(
        segments.mall_segments(spark, odd_dir, output_dir=outputs.folder)
    )
    points = brute_force.min_max(
        customers[["annual_income", "spending_score"]]
    ).dropna()
    distances = brute_force.squared_distances(
        points, result[["centre_income", "centre_spending"]]
    )
    members = customers.loc[points.index].assign(gap=distances.min(axis=1))
    expected = [
        (
            i,
            len(rows),
            rows.gap.sum(),
            rows.age.mean(),
            (rows.gender == "Male").mean(),
            len(points),
        )
        for i, rows in members.groupby(distances.argmin(axis=1))
    ]
    assert_rows_equal(
        result.drop(columns=["centre_income", "centre_spending"]), expected
    )
    assert result.centre_income.is_monotonic_increasing
    assert result.inertia.sum() <= 1.01 * brute_force.find_min_inertia(points, 5)
    assert outputs.table("customers").cluster_assigned.count() == len(points)


def test_age_segments_are_three_near_optimal_clusters(spark, odd_dir, customers):
    groups = segments.mall_age_segments(spark, odd_dir).collect()
    ages = customers[["age"]].dropna()
    assert sum(
        group.inertia for group in groups
    ) <= 1.01 * brute_force.find_min_inertia(ages, 3)
    assert sum(group.n_rows for group in groups) == groups[0].n_total == len(ages)
    for group in groups:
        rows = customers[customers.age.between(group.min_age, group.max_age)]
        expected = (
            len(rows),
            rows.age.mean(),
            *rows.spending_score.agg(["mean", "std"]),
        )
        actual = (
            group.n_rows,
            group.centre_age,
            group.mean_spending,
            group.std_spending,
        )
        assert actual == pytest.approx(expected)


def test_elbow_curve_recovers_five_synthetic_segments(spark, odd_dir, customers):
    inertia = (
        to_pandas(segments.mall_elbow_curve(spark, odd_dir, max_k=7))
        .set_index("k")
        .inertia
    )
    points = brute_force.min_max(
        customers[["annual_income", "spending_score"]]
    ).dropna()
    min_inertias = [brute_force.find_min_inertia(points, k) for k in range(1, 8)]
    assert inertia.tolist() == pytest.approx(min_inertias, rel=0.1)
    assert inertia[4] - inertia[5] > 3 * (inertia[5] - inertia[6])


def test_all_variable_segments_are_near_optimal(spark, odd_dir, customers):
    result = to_pandas(segments.mall_all_variable_segments(spark, odd_dir))
    features = customers[MEASURES].assign(
        is_male=(customers.gender == "Male").astype(int)
    )
    points = brute_force.min_max(features).dropna()
    assert result.n_rows.sum() == len(points)
    assert result.mean_age @ result.n_rows == pytest.approx(
        customers.age[points.index].sum()
    )
    assert result.inertia.sum() <= 1.05 * brute_force.find_min_inertia(points, 6)
