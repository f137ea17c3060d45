import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators.charts.boxes import box_stats, grouped_box_stats
from tablewright.operators.charts.density import grouped_density
from tablewright.operators.charts.grids import pair_grid, scatter_grid
from tablewright.operators.charts.histograms import binned_counts, histograms
from tests.support import NAN, assert_rows_equal, create_df, numbers, to_pandas

COLUMNS = {
    "on_edges": [i / 10 for i in range(31)],
    "constant": [250.0] * 31,
    "zero": [0.0] * 31,
    "skewed": [1.5**i for i in range(31)],
}


def test_histograms_match_numpy(spark):
    actual = to_pandas(
        histograms(numbers(spark, **COLUMNS, empty=[None, NAN] * 15 + [None]))
    )
    assert set(actual.column_name) == set(COLUMNS)
    for name, bins in actual.groupby("column_name"):
        counts, edges = np.histogram(COLUMNS[name])
        assert bins.n.tolist() == counts.tolist()
        assert [*bins.lower_edge, bins.upper_edge.iloc[-1]] == edges.tolist()


def test_right_closed_bins_match_pandas(spark):
    for name, bins in to_pandas(binned_counts(numbers(spark, **COLUMNS))).groupby(
        "column_name"
    ):
        binned, edges = pd.cut(COLUMNS[name], 10, retbins=True)
        assert bins.n.tolist() == binned.value_counts().tolist()
        assert [*bins.lower_edge, bins.upper_edge.iloc[-1]] == pytest.approx(edges)


def test_whisker_includes_value_equal_to_iqr_fence(spark):
    df = numbers(
        spark, on_fence=[1, 2, 3, 4, 7], flat=[0, 0, 0, 0, 1], empty=[None] * 5
    )
    assert_rows_equal(
        box_stats(df),
        [
            ("on_fence", 5, 1.0, 2.0, 3.0, 4.0, 7.0, 1.0, 7.0, 0),
            ("flat", 5, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 1),
            ("empty", 0, *[None] * 7, 0),
        ],
    )


def test_computes_box_stats_per_group(at_any_size, spark):
    rows = [("", x) for x in (1, 2, 3, 10, NAN)] + [
        ("one", 4),
        (None, 5),
        ("empty", None),
    ]
    assert_rows_equal(
        grouped_box_stats(create_df(spark, "g string, x double", rows), "x", by="g"),
        [("", 4, 1.0, 1.75, 2.5, 4.75, 10.0, 1.0, 3.0, 1), ("one", 1, *[4.0] * 7, 0)],
    )


def test_grouped_density_matches_gaussian_kde(at_any_size, spark):
    values = np.array([1, 2, 2, 2, 9.5])
    rows = [("varied", x) for x in values] + [
        ("flat", 3),
        ("flat", 3),
        ("one", 1),
        (None, 2),
    ]
    curve = to_pandas(
        grouped_density(create_df(spark, "g string, x double", rows), "x", by="g")
    )
    curve = curve.sort_values("point")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid_points = np.linspace(1 - 2 * bandwidth, 9.5 + 2 * bandwidth, 100)
    kernels = np.exp(-0.5 * ((grid_points[:, None] - values) / bandwidth) ** 2)
    assert set(curve.g) == {"varied"}
    assert curve.x.to_numpy() == pytest.approx(grid_points)
    expected_density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    assert curve.density.to_numpy() == pytest.approx(expected_density)


def test_facets_share_axes_computed_from_plotted_rows(spark):
    rows = [
        ("a", 0, 7, 1),
        ("a", 4, 7, None),
        ("b", 5, 7, 3),
        ("b", 10, 7, 5),
        (None, 99, 99, 0),
    ]
    df = create_df(
        spark, "facet string, x double, y double, z double", [*rows, ("a", -50, NAN, 0)]
    )
    grid = scatter_grid(df, "x", "y", by="facet", bins=2, mean_z=F.avg("z"))
    assert_rows_equal(
        grid, [("a", 0, 1, 0.0, 7.0, 2, 1.0), ("b", 1, 1, 5.0, 7.0, 2, 4.0)]
    )


def test_pair_grid_drops_missing_values_per_panel(spark):
    grid = pair_grid(
        numbers(spark, a=[0, 1, 1, None], b=[5, 9, NAN, 9]), ["a", "b"], bins=2
    )
    assert_rows_equal(
        grid,
        [
            ("a", "a", 0, 0, 1),
            ("a", "a", 1, 1, 2),
            ("a", "b", 0, 0, 1),
            ("a", "b", 1, 1, 1),
            ("b", "b", 0, 0, 1),
            ("b", "b", 1, 1, 2),
        ],
    )
