import numpy as np
import pandas as pd
import pytest

from tablewright.plans.flowers import jobs
from tablewright.plans.flowers.jobs import CENTRE_COLUMNS, PETAL_COLUMNS
from tablewright.sources.catalog import FLOWERS
from tests import brute_force
from tests.support import assert_rows_equal, read_pandas, to_pandas


@pytest.fixture(scope="module")
def flowers(odd_dir):
    return read_pandas(odd_dir, FLOWERS).set_index("specimen_id")


@pytest.fixture(scope="module")
def points(flowers):
    return brute_force.min_max(flowers[PETAL_COLUMNS]).dropna()


@pytest.fixture(scope="module")
def labelled(spark, odd_dir):
    return to_pandas(jobs.flower_clustering(spark, odd_dir)).set_index("specimen_id")


def test_assigns_complete_rows_to_nearest_near_optimal_centre(
    flowers, points, labelled
):
    centres = labelled.groupby("cluster_assigned")[CENTRE_COLUMNS].first().to_numpy()
    distances = brute_force.squared_distances(points, centres)
    assigned = labelled.loc[points.index]
    assert_rows_equal(labelled.species.reset_index(), flowers.species.reset_index())
    assert labelled.drop(points.index).cluster_assigned.isna().all()
    assert assigned.cluster_assigned.tolist() == distances.argmin(axis=1).tolist()
    assert assigned.sq_distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert points.groupby(assigned.cluster_assigned).mean().to_numpy() == pytest.approx(
        centres
    )
    assert assigned.sq_distance.sum() <= 1.01 * brute_force.find_min_inertia(points, 3)


def test_cluster_sizes_and_inertia_match_labels(spark, odd_dir, labelled):
    sizes = jobs.flower_cluster_sizes(spark, odd_dir).select("n_rows", "inertia")
    assert_rows_equal(
        sizes, labelled.groupby("cluster_assigned").sq_distance.agg(["count", "sum"])
    )


def test_species_crosstab_matches_cluster_labels(spark, odd_dir, labelled):
    counts = pd.crosstab(labelled.species, labelled.cluster_assigned)
    expected = [
        (species, cluster, n, sum(row), n / sum(row))
        for species, *row in counts.itertuples()
        for cluster, n in enumerate(row)
    ]
    assert_rows_equal(jobs.flower_cluster_vs_species(spark, odd_dir), expected)


def test_scatter_counts_match_species_and_cluster_labels(spark, odd_dir, labelled):
    grid = to_pandas(jobs.flower_cluster_scatter(spark, odd_dir))
    counts = grid.groupby(["coloured_by", "colour"]).n.sum()
    assigned = labelled.dropna(subset="cluster_assigned")
    assert counts["species"].to_dict() == assigned.species.value_counts().to_dict()
    assert (
        counts["cluster"].tolist()
        == assigned.groupby("cluster_assigned").size().tolist()
    )


def test_elbow_curve_inertia_is_near_optimal_for_every_k(spark, odd_dir, points):
    curve = jobs.flower_elbow_curve(spark, odd_dir).collect()
    assert [(row.k, row.n_rows) for row in curve] == [
        (k, len(points)) for k in range(1, 15)
    ]
    for row in curve:
        centres = np.column_stack([row.centre_lengths, row.centre_widths])
        assert len(centres) == row.k
        assert row.inertia == pytest.approx(
            brute_force.squared_distances(points, centres).min(1).sum()
        )
        assert row.inertia <= 1.1 * brute_force.find_min_inertia(points, row.k)
