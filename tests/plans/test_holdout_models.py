"""Compare jobs that fit on train and evaluate on every split with a pandas reference."""

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.customers.preparation import mall_encode_split_scale
from tablewright.plans.customers.spending import BASE_FEATURES, mall_spending_model
from tablewright.plans.properties import error_model
from tablewright.plans.properties.columns import COLUMN_ALIASES
from tablewright.plans.properties.error_model import CANDIDATE_FEATURES
from tablewright.plans.properties.preparation import property_prepare_splits
from tablewright.plans.properties.sql import EXTRACT
from tablewright.sources.catalog import CUSTOMERS, PROPERTIES, TRANSACTIONS
from tests import brute_force, odd_tables
from tests.support import assert_rows_equal, read_pandas, run_sql_to_pandas, to_pandas

OUTLIER_COLUMNS = ["bedrooms", "bathrooms", "area", "tax_value"]


@pytest.fixture(scope="module")
def prepared(spark, odd_dir):
    rows = to_pandas(property_prepare_splits(spark, odd_dir))
    return rows.assign(age=2017 - rows.year_built)


@pytest.fixture(scope="module")
def judged(prepared):
    """Return the expected evaluation rows, one per feature selector and split."""
    scaled = brute_force.min_max(
        prepared[CANDIDATE_FEATURES], prepared[prepared.split == "train"]
    )
    complete = scaled.join(prepared[["logerror", "split"]]).dropna()
    train = complete[complete.split == "train"]
    remaining = list(CANDIDATE_FEATURES)
    top_features = (
        train[CANDIDATE_FEATURES].corrwith(train.logerror).abs().nlargest(3).index
    )
    while len(remaining) > 3:
        _, slopes = brute_force.least_squares(train[remaining], train.logerror)
        del remaining[np.abs(slopes).argmin()]

    rows = []
    selections = {
        "kbest": [name for name in CANDIDATE_FEATURES if name in top_features],
        "rfe": remaining,
    }
    for name, features in selections.items():
        intercept, slopes = brute_force.least_squares(train[features], train.logerror)
        for split, group in complete.groupby("split"):
            metrics = brute_force.compute_holdout_metrics(
                group.logerror, intercept + group[features] @ slopes
            )
            size = int((prepared.split == split).sum())
            rows.append(
                (
                    name,
                    split,
                    features,
                    slopes.tolist(),
                    float(intercept),
                    size,
                    *metrics,
                )
            )
    return rows


def test_fits_both_selectors_on_train_and_evaluates_every_split(
    spark, odd_dir, prepared, judged, outputs
):
    result = error_model.property_scale_select_evaluate(
        spark, odd_dir, output_dir=outputs.folder
    )
    assert_rows_equal(result, judged, 1e-6)
    assert len(outputs.splits()) == len(prepared)
    train = outputs.table("splits/train")[CANDIDATE_FEATURES]
    assert (set(train.min()), set(train.max())) == ({0}, {1})
    sse = (outputs.table("holdout/predictions").residual ** 2).sum()
    assert outputs.table("holdout/errors").sse.sum() == pytest.approx(sse)


def test_saved_best_model_scores_parcels(
    spark, odd_dir, prepared, judged, outputs, tmp_path
):
    validation_rows = (row for row in judged if row[1] == "validate")
    name, _, features, slopes, intercept, *_ = min(
        validation_rows, key=lambda row: row[7]
    )
    parcels = read_pandas(odd_dir, PROPERTIES).rename(columns=COLUMN_ALIASES)
    extract = run_sql_to_pandas(odd_dir, EXTRACT)
    is_inlier = True
    for step, column in enumerate(OUTLIER_COLUMNS):
        q1, q3 = brute_force.trimmed(extract, OUTLIER_COLUMNS[:step])[column].quantile(
            [0.25, 0.75]
        )
        is_inlier &= parcels[column].between(
            q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), "neither"
        )
    train = prepared[prepared.split == "train"]
    median = parcels.set_index("parcelid").year_built[train.parcelid].median()
    with_age = parcels.assign(age=2017 - parcels.year_built.fillna(median))
    is_complete = with_age[CANDIDATE_FEATURES].notna().all(axis=1)
    expected = parcels[["parcelid"]].assign(
        status=np.select([~is_complete, is_inlier], ["incomplete", "ok"], "outlier"),
        year_missing=parcels.year_built.isna(),
        selector=name,
        predicted=(
            intercept + brute_force.min_max(with_age[features], train) @ slopes
        ).where(is_complete),
    )
    assert expected.status.nunique() == 3
    scored = error_model.property_score_parcels(
        spark, odd_dir, output_dir=outputs.folder
    )
    assert_rows_equal(scored, expected, 1e-6)

    properties_only_dir = odd_tables.write(
        tmp_path, {PROPERTIES: odd_tables.build_tables()[PROPERTIES]}
    )
    rescored = error_model.property_score_parcels(
        spark, properties_only_dir, outputs.path("model")
    )
    assert_rows_equal(rescored, scored)


def test_fits_three_spending_models_on_train(spark, odd_dir, outputs):
    result = mall_spending_model(spark, odd_dir, output_dir=outputs.folder)
    centres = result.where("model = 'age_clusters'").first().centre_ages
    customers = to_pandas(mall_encode_split_scale(spark, odd_dir))
    complete = customers.dropna(subset=[*BASE_FEATURES, "spending_score"])
    is_train = complete.split == "train"
    distances = (complete[["age"]].to_numpy() - centres) ** 2
    min_inertia = brute_force.find_min_inertia(
        complete[is_train][["age"]].to_numpy(), 3
    )
    assert distances[is_train].min(axis=1).sum() <= 1.05 * min_inertia

    clusters = pd.get_dummies(
        pd.Series(distances.argmin(axis=1), complete.index), dtype=float
    )
    extra_features = {
        "plain": complete[[]],
        "age_band": (complete[["age"]] > 40) * 1.0,
        "age_clusters": clusters,
    }
    expected = []
    for name, extra in extra_features.items():
        features = complete[BASE_FEATURES].join(extra)
        target = complete.spending_score[is_train]
        intercept, slopes = brute_force.least_squares(features[is_train], target)
        for split, group in complete.assign(
            predicted=intercept + features @ slopes
        ).groupby("split"):
            metrics = brute_force.compute_holdout_metrics(
                group.spending_score, group.predicted
            )
            size = int((customers.split == split).sum())
            expected.append(
                (name, split, centres if extra is clusters else None, size, *metrics)
            )
    assert_rows_equal(result, expected, 1e-6)
    assert len(outputs.table("holdout/predictions")) == 3 * len(complete)


def test_empty_training_data_returns_only_counts_and_flags(spark, tmp_path):
    data_dir = odd_tables.write(
        tmp_path, odd_tables.build_tables() | {TRANSACTIONS: [], CUSTOMERS: []}
    )
    evaluation = error_model.property_scale_select_evaluate(spark, data_dir)
    evaluation = evaluation.drop("selector", "split")
    assert_rows_equal(
        evaluation, [(None, None, None, 0, 0, None, None, None, None)] * 6
    )
    scored = error_model.property_score_parcels(spark, data_dir).drop(
        "parcelid", "year_missing"
    )
    assert_rows_equal(
        scored.distinct(), [("incomplete", "kbest", None), ("outlier", "kbest", None)]
    )
    spending = mall_spending_model(spark, data_dir).drop("model", "split")
    assert_rows_equal(spending, [(None, 0, 0, None, None, None, None)] * 9)
