import numpy as np
import pytest

from tablewright.operators.clustering import diagnostics, seeding
from tablewright.operators.clustering.segments import (
    CLUSTER_COL,
    KMeansClusterer,
    SegmentModel,
)
from tablewright.operators.features.splits import Splits
from tests import brute_force
from tests.support import NAN, assert_rows_equal, create_df, numbers


def make_blobs(dimensions=2, k=4, size=60):
    rng = np.random.default_rng(5)
    centres = rng.uniform(0, 100, (k, dimensions))
    return np.repeat(centres, size, axis=0) + rng.normal(0, 2, (k * size, dimensions))


def points_to_df(spark, points):
    return numbers(
        spark, **{f"f{axis}": values for axis, values in enumerate(points.T)}
    )


def fit(spark, points, **params):
    df = points_to_df(spark, points)
    return KMeansClusterer(inputCols=df.columns, scale=False, **params).fit(df)


def inertia(points, centres):
    return brute_force.squared_distances(points, centres).min(axis=1).sum()


@pytest.mark.parametrize("dimensions", [1, 2, 5, 9])
def test_inertia_is_close_to_best_random_restart(spark, dimensions):
    points = make_blobs(dimensions)
    centres = fit(spark, points, k=4).centres
    assert centres == sorted(centres)
    assert inertia(points, centres) <= 1.01 * brute_force.find_min_inertia(points, 4)


@pytest.mark.parametrize("max_cells", [60, seeding.MAX_CELLS])
def test_extreme_outlier_does_not_degrade_other_clusters(spark, monkeypatch, max_cells):
    monkeypatch.setattr(seeding, "MAX_CELLS", max_cells)
    points = make_blobs()
    centres = fit(spark, np.vstack([points, [1e7, 1e7]]), k=5).centres
    assert inertia(points, centres) <= 1.01 * brute_force.find_min_inertia(points, 4)


@pytest.mark.parametrize(("dimensions", "max_cells"), [(2, 1000), (7, 1000), (9, 100)])
def test_centres_are_independent_of_row_order_and_partitioning(
    spark, monkeypatch, dimensions, max_cells
):
    monkeypatch.setattr(seeding, "MAX_CELLS", max_cells)
    points = np.random.default_rng(6).uniform(size=(400, dimensions))
    reversed_df = points_to_df(spark, points[::-1]).repartition(5)
    reversed_model = KMeansClusterer(
        inputCols=reversed_df.columns, scale=False, k=6
    ).fit(reversed_df)
    assert np.array(fit(spark, points, k=6).centres) == pytest.approx(
        np.array(reversed_model.centres)
    )


def test_warm_start_matches_lloyds_algorithm_and_preserves_cluster_ids(spark):
    points = np.random.default_rng(7).uniform(size=(300, 2))
    initial_centres = [[0.9, 0.9], [50.0, 50.0], [0.1, 0.1], [0.1, 0.3]]
    model = fit(spark, points, startCentres=initial_centres, tolerance=0)
    centres, iterations = brute_force.run_lloyd_kmeans(points, initial_centres)
    assert np.array(model.centres) == pytest.approx(centres)
    assert model.iterations == iterations
    profile = diagnostics.cluster_profile(model, points_to_df(spark, points)).collect()
    assert (profile[1].n_rows, profile[1].inertia, profile[1].n_total) == (0, 0.0, 300)


@pytest.mark.parametrize(
    ("values", "centres"), [([3, 3, 8], [[3], [8]]), ([None, NAN], [])]
)
def test_cluster_count_is_capped_at_distinct_point_count(spark, values, centres):
    df = numbers(spark, x=values)
    model = KMeansClusterer(inputCols=["x"], k=3, scale=False).fit(df)
    assert model.centres == centres
    assert model.with_centres(model.transform(df), ["centre"]).count() == len(values)


def test_loaded_model_assigns_new_rows_and_breaks_ties_by_lowest_cluster_id(
    spark, tmp_path
):
    KMeansClusterer(inputCols=["x"], k=2).fit(numbers(spark, x=[10, 20])).save(
        str(tmp_path / "model")
    )
    labelled_df = SegmentModel.load(str(tmp_path / "model")).transform(
        numbers(spark, x=[15, 30, NAN])
    )
    assert labelled_df.columns == ["x", "x_scaled", CLUSTER_COL, "sq_distance"]
    assert_rows_equal(
        labelled_df.drop("x"), [(0.5, 0, 0.25), (2.0, 1, 1.0), (None, None, None)]
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"k": 0}, {"k": 2, "startCentres": [[0]]}, {"startCentres": [[0, 0]]}],
)
def test_fit_rejects_invalid_params(spark, settings):
    with pytest.raises(ValueError):
        KMeansClusterer(inputCols=["x"], **settings).fit(numbers(spark, x=[1, 2]))


def test_elbow_curve_matches_hand_computed_values(spark):
    df = numbers(spark, x=[0, 2, 10, 12, None])
    curve_df = diagnostics.elbow_curve(df, ["x"], [1, 2, 5], scale=False)
    k2_centres = [[1.0], [11.0]]
    k5_centres = [[0.0], [2.0], [10.0], [12.0]]
    assert_rows_equal(
        curve_df,
        [(1, 4, 104.0, [[6.0]]), (2, 4, 4.0, k2_centres), (5, 4, 0.0, k5_centres)],
    )


def test_crosstab_includes_every_label_cluster_pair(spark):
    model = SegmentModel(inputCols=["x"], clusterCentres=[[0.0], [10.0]])
    rows = [(1, "a"), (2, "a"), (9, "a"), (9, "A"), (None, "b"), (1, None)]
    df = create_df(spark, "x double, label string", rows)
    assert_rows_equal(
        diagnostics.cluster_label_crosstab(model, df, "label"),
        [
            ("a", 0, 2, 3, 2 / 3),
            ("a", 1, 1, 3, 1 / 3),
            ("A", 0, 0, 1, 0.0),
            ("A", 1, 1, 1, 1.0),
        ],
    )


def test_cluster_without_training_targets_predicts_global_mean(spark):
    model = SegmentModel(inputCols=["x"], clusterCentres=[[0.0], [10.0], [20.0]])
    rows = [(0, 1, "train"), (10, 3, "train"), (20, None, "train"), (20, 6, "test")]
    sizes = {"train": 3, "validate": 0, "test": 1}
    splits = Splits(create_df(spark, "x double, y double, split string", rows), sizes)
    assert_rows_equal(
        diagnostics.cluster_lift(model, splits, "y"),
        [
            ("train", 2, 0.0, 1.0, True),
            ("validate", 0, *[None] * 3),
            ("test", 1, 4.0, 4.0, False),
        ],
    )
