import datetime
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tablewright.functions.schema import numeric_columns
from tablewright.operators.clustering.segments import SegmentModel
from tablewright.operators.features.imputation import MedianImputerModel
from tablewright.operators.models.linear import LinearModel
from tablewright.plans.properties import (
    cleaning,
    clusters,
    models,
    preparation,
    profiling,
)
from tablewright.plans.properties.columns import CUTOFF_DATE, MEASURES, TAX_VALUE
from tablewright.plans.properties.extract import property_acquire, load_cached_extract
from tablewright.plans.properties.sql import EXTRACT
from tablewright.sources.catalog import PROPERTIES, TRANSACTIONS
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_pandas,
    run_sql_to_pandas,
    to_pandas,
)


@pytest.fixture(scope="module")
def properties(odd_dir):
    return read_pandas(odd_dir, PROPERTIES)


@pytest.fixture(scope="module")
def extract(odd_dir):
    return run_sql_to_pandas(odd_dir, EXTRACT)


def test_cutoff_date_is_configurable(spark, odd_dir):
    result = property_acquire(spark, odd_dir, cutoff=datetime.date(2017, 6, 30))
    assert_matches_sql(result, odd_dir, EXTRACT.replace("2017-12-31", "2017-06-30"))


def test_trims_outliers_splits_and_imputes_with_train_median(
    at_any_size, spark, odd_dir, extract, outputs
):
    rows = to_pandas(
        preparation.property_prepare_splits(spark, odd_dir, output_dir=outputs.folder)
    )
    inliers = brute_force.trimmed(
        extract, ["bedrooms", "bathrooms", "area", "tax_value"]
    )
    year_built = inliers.groupby("parcelid").year_built.first()
    median = year_built[rows.parcelid[rows.split == "train"]].median()

    assert inliers.year_built.hasnans
    imputed = inliers.fillna({"year_built": median}).astype(rows.dtypes.drop("split"))
    assert_rows_equal(rows.drop(columns="split"), imputed)
    assert rows.split.value_counts().to_dict() == brute_force.compute_split_sizes(
        len(inliers)
    )
    assert_rows_equal(outputs.splits(), rows)
    assert MedianImputerModel.load(outputs.path("imputer")).medians == {
        "year_built": median
    }
    assert "fips" not in numeric_columns(
        spark.read.parquet(outputs.path("splits/train"))
    )


def test_cached_extract_avoids_reading_source_tables(spark, odd_dir, tmp_path):
    load_cached_extract(spark, odd_dir, str(tmp_path))
    from_cache = preparation.property_prepare_splits(
        spark, "nowhere", cache_dir=str(tmp_path)
    )
    columns = ["parcelid", "logerror", "transactiondate", "year_built", "split"]
    from_sources = preparation.property_prepare_splits(spark, odd_dir)
    assert from_cache.dtypes == from_sources.dtypes
    assert_rows_equal(from_cache.select(columns), from_sources.select(columns))


def test_clean_output_excludes_sparse_columns(spark, odd_dir, extract, outputs):
    result = to_pandas(cleaning.property_wrangle_clean(spark, odd_dir, outputs.folder))
    clean = outputs.table("clean")
    assert set(result) - set(clean) == {
        "poolcnt",
        "storytypeid",
        "storydesc",
        "taxdelinquencyflag",
    }
    assert_rows_equal(clean, result[clean.columns])
    assert (
        outputs.table("before/nulls_by_row").num_cols_missing.sum()
        == extract.isna().sum().sum()
    )


def test_writes_inliers_for_inner_and_outer_fences(spark, odd_dir, properties, outputs):
    cleaning.outlier_fences(spark, odd_dir, outputs.folder)
    for fence, k in {"inner": 1.5, "outer": 3}.items():
        inliers = brute_force.trimmed(properties, cleaning.SIZE_AND_VALUE_COLUMNS, k)
        assert_rows_equal(outputs.table(fence), inliers)


def test_approx_describe_is_exact_except_for_quartiles(spark, odd_dir, properties):
    summary = profiling.approx_describe(spark, odd_dir, rank_error=0.02).collect()
    assert [row.column_name for row in summary] == MEASURES
    for row in summary:
        values = properties[row.column_name]
        expected = values.agg(["count", "mean", "std", "min", "max"]).tolist()
        assert [
            row.n,
            row.mean,
            row.std,
            row.min_value,
            row.max_value,
        ] == pytest.approx(expected)
        for p, actual in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
            assert brute_force.is_approx_quantile(values, actual, p, 0.02)


def test_rfe_matches_least_squares_refit_at_each_step(spark, odd_dir, properties):
    report = to_pandas(models.recursive_feature_elimination(spark, odd_dir)).set_index(
        "feature"
    )
    complete = properties.dropna(subset=[*models.VALUE_CANDIDATE_FEATURES, TAX_VALUE])
    assert set(report.n) == {len(complete)}
    assert report.selected.tolist() == (report.ranking == 1).tolist()
    assert sorted(report.ranking) == [1, 1, 1, 2, 3, 4, 5, 6]
    for ranking in range(1, 7):
        remaining = report[report.ranking <= ranking]
        _, slopes = brute_force.least_squares(
            complete[remaining.index], complete[TAX_VALUE]
        )
        is_current_rank = (remaining.ranking == ranking).to_numpy()
        assert remaining.coefficient[is_current_rank].tolist() == pytest.approx(
            slopes[is_current_rank], abs=1e-6
        )
        assert is_current_rank[abs(slopes).argmin()]


def test_price_model_fits_only_on_sales_up_to_cutoff(
    spark, odd_dir, properties, outputs
):
    result = models.select_fit_evaluate(spark, odd_dir, output_dir=outputs.folder)
    candidates = models.PRICE_CANDIDATE_FEATURES
    sales = read_pandas(odd_dir, TRANSACTIONS).merge(properties)
    sales = sales.dropna(subset=[*candidates, "saleprice", "transactiondate"])
    splits = dict(
        list(
            sales.groupby(
                np.where(sales.transactiondate <= CUTOFF_DATE, "train", "test")
            )
        )
    )
    train = splits["train"]
    top_correlations = train[candidates].corrwith(train.saleprice).abs().nlargest(3)
    selected = [name for name in candidates if name in top_correlations]
    intercept, slopes = brute_force.least_squares(train[selected], train.saleprice)

    expected = []
    for name, rows in splits.items():
        model_rmse = float(
            np.sqrt(
                ((rows.saleprice - intercept - rows[selected] @ slopes) ** 2).mean()
            )
        )
        baseline_rmse = float(rows.saleprice.std(ddof=0))
        metrics = (
            model_rmse,
            baseline_rmse,
            1 - (model_rmse / baseline_rmse) ** 2,
            model_rmse < baseline_rmse,
        )
        expected.append((name, ",".join(selected), len(rows), *metrics))
    assert_rows_equal(result, expected)
    assert LinearModel.load(outputs.path("model")).intercept == pytest.approx(intercept)


def test_price_model_result_is_empty_without_training_sales(spark, odd_dir):
    assert models.select_fit_evaluate(
        spark, odd_dir, cutoff=datetime.date(2000, 1, 1)
    ).isEmpty()


def test_ranks_regressors_by_holdout_adjusted_r2(spark, odd_dir, properties, outputs):
    leaderboard = to_pandas(
        models.compare_regressors(spark, odd_dir, output_dir=outputs.folder)
    )
    leaderboard = leaderboard.set_index("model")
    predictions = outputs.table("models/predictions")
    squared_errors = (predictions[TAX_VALUE] - predictions.prediction) ** 2

    assert leaderboard.position.tolist() == list(range(1, 9))
    assert leaderboard.adjusted_r2.is_monotonic_decreasing
    assert set(leaderboard.n_train + leaderboard.n_test) == {
        properties[TAX_VALUE].count()
    }
    assert dict(leaderboard.rmse**2) == pytest.approx(
        dict(squared_errors.groupby(predictions.model).mean())
    )
    assert leaderboard.r2["baseline"] <= 0 < leaderboard.r2.drop("baseline").min()

    labelled = properties.dropna(subset=TAX_VALUE)
    is_test = labelled.parcelid.isin(predictions.parcelid)
    target = labelled[TAX_VALUE]
    numeric_features = labelled[[*models.BUILDING_FEATURES, "latitude", "longitude"]]
    county_dummies = pd.get_dummies(labelled.fips, dtype=int)
    features = numeric_features.fillna(numeric_features[~is_test].mean()).join(
        county_dummies
    )
    intercept, slopes = brute_force.least_squares(features[~is_test], target[~is_test])
    expected_rmse = np.sqrt(
        ((target - intercept - features @ slopes)[is_test] ** 2).mean()
    )
    assert leaderboard.rmse["least_squares"] == pytest.approx(expected_rmse)


@pytest.fixture(scope="module")
def clustered(spark, odd_dir):
    return to_pandas(clusters.property_cluster_features(spark, odd_dir))


def test_fits_clusters_on_train_and_labels_every_split(extract, clustered):
    features = clusters.CLUSTER_FEATURES
    is_train = clustered.split == "train"
    points = brute_force.min_max(clustered[features], clustered[is_train]).to_numpy()
    centres = (
        clustered.groupby("cluster_assigned").first().filter(like="centre_").to_numpy()
    )
    distances = brute_force.squared_distances(points, centres)

    assert_rows_equal(
        clustered.iloc[:, :6],
        extract.dropna(subset="year_built")[clustered.columns[:6]],
    )
    assert clustered.split.value_counts().to_dict() == brute_force.compute_split_sizes(
        len(clustered)
    )
    assert clustered.filter(like="_scaled").to_numpy() == pytest.approx(points)
    assert clustered.cluster_assigned.tolist() == distances.argmin(axis=1).tolist()
    min_inertia = brute_force.find_min_inertia(points[is_train], 3)
    assert distances[is_train].min(axis=1).sum() <= 1.01 * min_inertia


def test_compares_logerror_between_train_clusters_with_welch_test(
    spark, odd_dir, clustered
):
    train = clustered[clustered.split == "train"].dropna(subset="logerror")
    expected = []
    for (i, a), (j, b) in combinations(train.groupby("cluster_assigned").logerror, 2):
        t, dof = brute_force.welch(a, b)
        p = brute_force.two_sided_t_p_value(t, dof)
        stats = (len(a), len(b), a.mean(), b.mean(), a.var(), b.var())
        expected.append((i, j, *stats, t, dof, p, p < 0.05))
    assert_rows_equal(
        clusters.property_cluster_error_tests(spark, odd_dir), expected, 1e-7
    )


def test_cluster_lift_uses_train_means(spark, odd_dir, clustered):
    with_logerror = clustered.dropna(subset="logerror")
    train = with_logerror[with_logerror.split == "train"]
    cluster_means = train.groupby("cluster_assigned").logerror.mean()
    expected = []
    for name, rows in with_logerror.groupby("split"):
        predictions = (rows.cluster_assigned.map(cluster_means), train.logerror.mean())
        cluster_rmse, baseline_rmse = (
            float(np.sqrt(((rows.logerror - pred) ** 2).mean())) for pred in predictions
        )
        expected.append(
            (name, len(rows), cluster_rmse, baseline_rmse, cluster_rmse < baseline_rmse)
        )
    assert_rows_equal(clusters.property_cluster_lift(spark, odd_dir), expected)


def test_kmeans_warm_starts_from_default_then_saved_centres(
    spark, odd_dir, properties, outputs
):
    result = clusters.kmeans_warm_start(spark, odd_dir, output_dir=outputs.folder)
    points = brute_force.min_max(properties[["latitude", "longitude"]].dropna())
    centres, iterations = brute_force.run_lloyd_kmeans(
        points, clusters.REGION_CENTRES, tolerance=1e-4
    )
    distances = brute_force.squared_distances(points, centres)
    cluster_distances = [distances[distances.argmin(axis=1) == i, i] for i in range(5)]
    expected = [
        (i, *centres[i], len(d), d.sum(), iterations)
        for i, d in enumerate(cluster_distances)
    ]
    assert_rows_equal(result, expected)

    clusters.kmeans_warm_start(
        spark, odd_dir, outputs.path("model"), outputs.path("again")
    )
    assert SegmentModel.load(outputs.path("again/model")).iterations == 1
